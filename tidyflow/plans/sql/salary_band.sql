-- needs: banded
SELECT salary, salary_category FROM banded
