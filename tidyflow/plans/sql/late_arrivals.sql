WITH lags AS (
  SELECT batch_id,
    (CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) - DATE '1970-01-01')
      - CAST(floor(epoch(extracted_at) / 86400) AS INTEGER) AS lag
  FROM employees
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
  max(lag) FILTER (WHERE lag > 0) AS max_days_late
FROM lags GROUP BY batch_id
