-- Shared steps of the employee transform, in DuckDB SQL.
-- DuckDB upper-cases 'ß' to 'ẞ' where Spark (full Unicode mapping) gives
-- 'SS', so 'ß' is mapped first. trim(x, ' ') removes U+0020 only.
-- cte: parsed
SELECT *,
  trim(upper(replace(name, 'ß', 'SS')), ' ') AS clean_name,
  coalesce(age, 0) AS clean_age,
  translate(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS clean_email,
  CASE WHEN regexp_full_match(translate(CAST(salary AS VARCHAR), '$,', ''),
         '[ \t\n\x0B\f\r]*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity))[ \t\n\x0B\f\r]*')
       THEN TRY_CAST(trim(translate(CAST(salary AS VARCHAR), '$,', ''),
         ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
  END AS clean_salary
FROM employees
-- cte: cleaned
SELECT clean_name AS name, clean_age AS age, clean_email AS email, clean_salary AS salary,
  department, hire_date
FROM parsed
-- cte: banded
SELECT *,
  CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_category,
  CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS age_group
FROM cleaned
-- cte: valid
SELECT * FROM banded
WHERE age >= 18 AND coalesce(salary >= 1000, false) AND coalesce(contains(email, '@'), false)
