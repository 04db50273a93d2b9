SELECT id, country_code FROM city c
WHERE country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country p WHERE p.code = c.country_code)
