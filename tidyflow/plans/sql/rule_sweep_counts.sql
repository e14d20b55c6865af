-- needs: cleaned
WITH checks AS ({{run_config_check}}),
rules AS (
  SELECT r.run_id,
    TRY_CAST(trim(r.min_age, ' ') AS DOUBLE) AS min_age,
    TRY_CAST(trim(r.min_salary, ' ') AS DOUBLE) AS min_salary,
    TRY_CAST(trim(r.salary_low, ' ') AS DOUBLE) AS salary_low,
    TRY_CAST(trim(r.salary_medium, ' ') AS DOUBLE) AS salary_medium
  FROM etl_runs r JOIN checks c ON r.run_id = c.run_id
  WHERE c.accepted
),
passing AS (
  SELECT r.run_id, e.salary < r.salary_low AS is_low, e.salary < r.salary_medium AS below_medium
  FROM rules r CROSS JOIN cleaned e
  WHERE e.age >= r.min_age AND coalesce(e.salary >= r.min_salary, false) AND coalesce(contains(e.email, '@'), false)
)
SELECT r.run_id,
  count(j.run_id) AS rows_valid,
  count(j.run_id) FILTER (WHERE j.is_low) AS low_count,
  count(j.run_id) FILTER (WHERE NOT j.is_low AND j.below_medium) AS medium_count,
  count(j.run_id) FILTER (WHERE NOT j.is_low AND NOT j.below_medium) AS high_count
FROM rules r LEFT JOIN passing j ON r.run_id = j.run_id
GROUP BY r.run_id
