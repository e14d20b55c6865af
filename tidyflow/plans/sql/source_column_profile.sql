SELECT 'name' AS column_name, count(*) - count(name) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(name AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT name) AS distinct_count, max(length(CAST(name AS VARCHAR))) AS max_length
FROM employees
UNION ALL
SELECT 'age' AS column_name, count(*) - count(age) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(age AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT age) AS distinct_count, max(length(CAST(age AS VARCHAR))) AS max_length
FROM employees
UNION ALL
SELECT 'email' AS column_name, count(*) - count(email) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(email AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT email) AS distinct_count, max(length(CAST(email AS VARCHAR))) AS max_length
FROM employees
UNION ALL
SELECT 'salary' AS column_name, count(*) - count(salary) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(salary AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT salary) AS distinct_count, max(length(CAST(salary AS VARCHAR))) AS max_length
FROM employees
UNION ALL
SELECT 'department' AS column_name, count(*) - count(department) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(department AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT department) AS distinct_count, max(length(CAST(department AS VARCHAR))) AS max_length
FROM employees
UNION ALL
SELECT 'hire_date' AS column_name, count(*) - count(hire_date) AS null_count,
  count(*) FILTER (regexp_full_match(CAST(hire_date AS VARCHAR), '[ \t\r\n]*')) AS blank_count,
  count(DISTINCT hire_date) AS distinct_count, max(length(CAST(hire_date AS VARCHAR))) AS max_length
FROM employees
