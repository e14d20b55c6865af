-- needs: parsed
SELECT name AS raw_name, clean_name AS name FROM parsed
