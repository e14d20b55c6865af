-- needs: cleaned
SELECT * FROM cleaned WHERE contains(email, '@')
