-- needs: valid
SELECT department, salary_category, count(*) AS count FROM valid GROUP BY department, salary_category
