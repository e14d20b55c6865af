WITH per_batch AS (
  SELECT name, age, email, salary, department, hire_date, batch_id, count(*) AS copies
  FROM employees GROUP BY name, age, email, salary, department, hire_date, batch_id
)
SELECT name, age, email, salary, department, hire_date,
  count(*) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch, sum(copies) AS rows
FROM per_batch
GROUP BY name, age, email, salary, department, hire_date
HAVING count(*) > 1
