-- needs: valid
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary, sum(salary) AS total_salary
FROM valid GROUP BY department
