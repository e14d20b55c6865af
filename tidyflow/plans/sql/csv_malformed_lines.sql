WITH unquoted AS (
  SELECT file_name, line_no, regexp_replace(line, '"[^"]*("|$)', '', 'g') AS u
  FROM employee_csv_lines WHERE line_no <> 1 AND line <> ''
)
SELECT file_name, line_no, CAST(1 + length(u) - length(replace(u, ',', '')) AS INTEGER) AS field_count
FROM unquoted
WHERE 1 + length(u) - length(replace(u, ',', '')) <> 6
