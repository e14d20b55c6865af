WITH lines AS (
  -- A line written with single quotes is read as if they were double quotes.
  SELECT file_name, line_no, line,
    CASE WHEN starts_with(trim(line), '{''') THEN replace(line, '''', '"') ELSE line END AS j
  FROM employee_json_lines WHERE trim(line) <> ''
)
SELECT file_name, line_no, line FROM lines
WHERE NOT (coalesce(json_valid(j), false) AND json_type(CASE WHEN json_valid(j) THEN j ELSE '0' END) = 'OBJECT')
