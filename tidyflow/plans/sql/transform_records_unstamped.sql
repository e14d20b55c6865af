-- needs: valid
SELECT name, age, email, salary, department, hire_date, salary_category, age_group FROM valid
