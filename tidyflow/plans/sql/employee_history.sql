WITH states AS (
  SELECT *, struct_pack(name, age, email, salary, department, hire_date) AS details FROM ({{employee_timeline}}) WHERE counts
), marked AS (
  SELECT *, CASE WHEN lag(until) OVER w = changed_at AND lag(details) OVER w IS NOT DISTINCT FROM details THEN 0 ELSE 1 END AS starts
  FROM states WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY employee_id ORDER BY changed_at) AS period FROM marked
)
SELECT employee_id, min(changed_at) AS valid_from, CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to,
  first(name) AS name, first(age) AS age, first(email) AS email, first(salary) AS salary, first(department) AS department,
  first(hire_date) AS hire_date
FROM numbered GROUP BY employee_id, period
