-- needs: cleaned
WITH flags AS (
  SELECT age >= 18 AS min_age, coalesce(salary >= 1000, false) AS min_salary,
    coalesce(contains(email, '@'), false) AS email
  FROM cleaned
)
SELECT 'min_age' AS rule, count(*) FILTER (WHERE min_age) AS passed, count(*) FILTER (WHERE NOT min_age) AS failed FROM flags
UNION ALL
SELECT 'min_salary', count(*) FILTER (WHERE min_salary), count(*) FILTER (WHERE NOT min_salary) FROM flags
UNION ALL
SELECT 'email', count(*) FILTER (WHERE email), count(*) FILTER (WHERE NOT email) FROM flags
