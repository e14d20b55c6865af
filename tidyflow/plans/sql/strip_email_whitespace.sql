-- needs: parsed
SELECT email AS raw_email, clean_email AS email FROM parsed
