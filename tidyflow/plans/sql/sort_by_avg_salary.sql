-- needs: valid
WITH dept AS (
  SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary, sum(salary) AS total_salary
  FROM valid GROUP BY department
)
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, department ASC NULLS FIRST) AS INTEGER) AS position,
  department, employee_count, avg_salary, total_salary
FROM dept
