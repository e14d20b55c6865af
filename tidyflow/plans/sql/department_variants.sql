WITH spellings AS (
  SELECT lower(trim(department, ' ')) AS normalized, department AS spelling, count(*) AS rows
  FROM employees WHERE department IS NOT NULL GROUP BY department
)
SELECT normalized, spelling, rows FROM spellings
WHERE normalized IN (SELECT normalized FROM spellings GROUP BY normalized HAVING count(*) > 1)
