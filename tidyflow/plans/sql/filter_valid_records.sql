-- needs: cleaned
SELECT * FROM cleaned
WHERE age >= 18 AND coalesce(salary >= 1000, false) AND coalesce(contains(email, '@'), false)
