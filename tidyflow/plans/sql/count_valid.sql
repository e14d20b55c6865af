-- needs: valid
SELECT count(*) AS rows_valid FROM valid
