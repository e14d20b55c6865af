-- needs: parsed
SELECT salary AS salary_text, count(*) AS occurrences
FROM parsed WHERE salary IS NOT NULL AND clean_salary IS NULL
GROUP BY salary
