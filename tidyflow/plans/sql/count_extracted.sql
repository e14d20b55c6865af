SELECT count(*) AS rows_read FROM employees
