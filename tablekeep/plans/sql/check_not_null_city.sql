SELECT id, 'id' AS column_name FROM city WHERE id IS NULL
UNION ALL SELECT id, 'name' FROM city WHERE name IS NULL
UNION ALL SELECT id, 'country_code' FROM city WHERE country_code IS NULL
UNION ALL SELECT id, 'district' FROM city WHERE district IS NULL
UNION ALL SELECT id, 'population' FROM city WHERE population IS NULL
