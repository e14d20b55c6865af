-- needs: parsed
SELECT age AS raw_age, clean_age AS age FROM parsed
