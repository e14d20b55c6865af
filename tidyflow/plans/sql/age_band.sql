-- needs: banded
SELECT age, age_group FROM banded
