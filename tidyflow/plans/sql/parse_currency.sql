-- needs: parsed
SELECT salary AS raw_salary, clean_salary AS salary FROM parsed
