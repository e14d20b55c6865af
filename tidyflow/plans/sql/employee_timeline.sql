-- needs: parsed from employee_changes
SELECT employee_id, changed_at, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS until,
  clean_name AS name, clean_age AS age, clean_email AS email, clean_salary AS salary, department, hire_date,
  NOT removed AND clean_age >= 18 AND coalesce(clean_salary >= 1000, false) AND coalesce(contains(clean_email, '@'), false) AS counts
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY batch_id DESC) AS place FROM parsed)
WHERE place = 1
