-- Employees in the lowest salary band.
SELECT id, name, age, city, salary, salary_category, source_name
FROM processed_data
WHERE salary_category = 'Low'
