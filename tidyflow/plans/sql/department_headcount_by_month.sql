WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at AT TIME ZONE 'UTC')), max(changed_at AT TIME ZONE 'UTC'), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM employee_changes
)
SELECT month, department, count(*) AS employee_count, sum(salary) AS total_salary
FROM months JOIN ({{employee_timeline}}) ON counts AND changed_at AT TIME ZONE 'UTC' < month + INTERVAL 1 MONTH
  AND (until IS NULL OR until AT TIME ZONE 'UTC' >= month + INTERVAL 1 MONTH)
GROUP BY month, department
