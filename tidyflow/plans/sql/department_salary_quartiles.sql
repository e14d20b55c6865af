-- needs: valid
WITH ranked AS (
  SELECT department, salary, row_number() OVER (PARTITION BY department ORDER BY salary) AS place,
    count(*) OVER (PARTITION BY department) AS total
  FROM valid
)
SELECT department, min(salary) FILTER (4 * place >= total) AS lower_quartile,
  min(salary) FILTER (4 * place >= 2 * total) AS median_salary, min(salary) FILTER (4 * place >= 3 * total) AS upper_quartile
FROM ranked GROUP BY department
