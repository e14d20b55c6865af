SELECT name, age, email, salary, department, hire_date FROM employees
