WITH checked AS (
  SELECT run_id, CASE
    WHEN NOT coalesce(lower(source_format) IN ('csv', 'json', 'parquet'), false) THEN 'source_format'
    WHEN NOT coalesce(lower(detail_format) IN ('csv', 'json', 'parquet'), false) THEN 'detail_format'
    WHEN NOT coalesce(lower(dept_summary_format) IN ('csv', 'json', 'parquet'), false) THEN 'dept_summary_format'
    WHEN NOT coalesce(lower(band_summary_format) IN ('csv', 'json', 'parquet'), false) THEN 'band_summary_format'
    WHEN NOT coalesce(lower(detail_mode) IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists', 'default'), false) THEN 'detail_mode'
    WHEN NOT coalesce(lower(dept_summary_mode) IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists', 'default'), false) THEN 'dept_summary_mode'
    WHEN NOT coalesce(lower(band_summary_mode) IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists', 'default'), false) THEN 'band_summary_mode'
    WHEN NOT coalesce(regexp_full_match(trim(min_age, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)'), false) THEN 'min_age'
    WHEN NOT coalesce(regexp_full_match(trim(min_salary, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)'), false) THEN 'min_salary'
    WHEN NOT coalesce(regexp_full_match(trim(salary_low, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)'), false) THEN 'salary_low'
    WHEN NOT coalesce(regexp_full_match(trim(salary_medium, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)'), false) THEN 'salary_medium'
    WHEN NOT coalesce(TRY_CAST(trim(salary_low, ' ') AS DOUBLE) <= TRY_CAST(trim(salary_medium, ' ') AS DOUBLE), false) THEN 'salary_cuts'
  END AS first_failure
  FROM etl_runs
)
SELECT run_id, first_failure IS NULL AS accepted, first_failure FROM checked
