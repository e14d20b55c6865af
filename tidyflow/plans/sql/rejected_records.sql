-- needs: banded
SELECT name, age, email, salary, department, hire_date, salary_category, age_group,
  NOT (age >= 18) AS fails_min_age,
  NOT coalesce(salary >= 1000, false) AS fails_min_salary,
  NOT coalesce(contains(email, '@'), false) AS fails_email
FROM banded
WHERE NOT (age >= 18 AND coalesce(salary >= 1000, false) AND coalesce(contains(email, '@'), false))
