-- needs: valid
WITH n AS (SELECT count(*) AS rows_written FROM valid)
SELECT run_id, detail_format,
  CASE WHEN lower(detail_format) IN ('csv', 'json', 'parquet') THEN lower(detail_format) END AS resolved_format,
  CASE WHEN lower(detail_format) IN ('csv', 'json', 'parquet') THEN n.rows_written END AS rows_written
FROM etl_runs CROSS JOIN n
