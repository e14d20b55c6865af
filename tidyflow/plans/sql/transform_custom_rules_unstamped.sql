-- needs: cleaned
-- The custom rules: minimum age 21, minimum salary 30000, salary cuts 60000 and 120000.
SELECT name, age, email, salary, department, hire_date,
  CASE WHEN salary < 60000 THEN 'Low' WHEN salary < 120000 THEN 'Medium' ELSE 'High' END AS salary_category,
  CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS age_group
FROM cleaned
WHERE age >= 21 AND coalesce(salary >= 30000, false) AND coalesce(contains(email, '@'), false)
