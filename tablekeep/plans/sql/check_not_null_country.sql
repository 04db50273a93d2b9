SELECT code, 'code' AS column_name FROM country WHERE code IS NULL
UNION ALL SELECT code, 'name' FROM country WHERE name IS NULL
UNION ALL SELECT code, 'continent' FROM country WHERE continent IS NULL
UNION ALL SELECT code, 'region' FROM country WHERE region IS NULL
UNION ALL SELECT code, 'surface_area' FROM country WHERE surface_area IS NULL
UNION ALL SELECT code, 'population' FROM country WHERE population IS NULL
UNION ALL SELECT code, 'local_name' FROM country WHERE local_name IS NULL
UNION ALL SELECT code, 'government_form' FROM country WHERE government_form IS NULL
UNION ALL SELECT code, 'code2' FROM country WHERE code2 IS NULL
