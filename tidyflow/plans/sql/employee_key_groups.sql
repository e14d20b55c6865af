WITH RECURSIVE used AS (
  SELECT DISTINCT employee_id, upper(replace(regexp_replace(email, '[ \t\n\x0B\f\r]', '', 'g'), 'ß', 'SS')) AS address FROM employee_changes
), links AS (
  SELECT DISTINCT a.employee_id AS a, b.employee_id AS b
  FROM used a JOIN used b USING (address) WHERE regexp_matches(address, '.@.', 's')
), reached AS (
  SELECT DISTINCT employee_id AS a, employee_id AS b FROM employee_changes
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS employee_id, min(b) AS person_id, count(*) AS key_count FROM reached GROUP BY a
