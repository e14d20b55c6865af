SELECT name, age, email, salary, hire_date, batch_id, extracted_at, department
FROM employees WHERE department = 'Customer Care'
