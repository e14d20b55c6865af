SELECT nullif(trim(name, ' ' || chr(9)), '') AS name, age,
  nullif(trim(email, ' ' || chr(9)), '') AS email,
  nullif(trim(salary, ' ' || chr(9)), '') AS salary,
  nullif(trim(department, ' ' || chr(9)), '') AS department,
  nullif(trim(hire_date, ' ' || chr(9)), '') AS hire_date,
  batch_id, extracted_at
FROM employees
