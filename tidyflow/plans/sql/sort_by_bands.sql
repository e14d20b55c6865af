-- needs: valid
WITH bands AS (
  SELECT age_group, salary_category, count(*) AS count FROM valid GROUP BY age_group, salary_category
)
SELECT CAST(row_number() OVER (ORDER BY age_group, salary_category) AS INTEGER) AS position,
  age_group, salary_category, count
FROM bands
