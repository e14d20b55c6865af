-- needs: parsed
SELECT batch_id, department, count(*) AS employee_count, avg(clean_salary) AS avg_salary,
  sum(clean_salary) AS total_salary
FROM parsed
WHERE clean_age >= 18 AND coalesce(clean_salary >= 1000, false) AND coalesce(contains(clean_email, '@'), false)
GROUP BY batch_id, department
