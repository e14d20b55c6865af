-- needs: valid
WITH dated AS (
  SELECT salary, CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(TRY_CAST(hire_date AS DATE)) END AS y
  FROM valid
)
SELECT CASE WHEN y >= 1 THEN y END AS hire_year, count(*) AS employee_count, avg(salary) AS avg_salary
FROM dated GROUP BY 1
