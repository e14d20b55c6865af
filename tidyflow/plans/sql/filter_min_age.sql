-- needs: cleaned
SELECT * FROM cleaned WHERE age >= 18
