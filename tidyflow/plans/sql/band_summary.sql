-- needs: valid
SELECT age_group, salary_category, count(*) AS count FROM valid GROUP BY age_group, salary_category
