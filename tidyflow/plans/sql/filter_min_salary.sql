-- needs: cleaned
SELECT * FROM cleaned WHERE salary >= 1000
