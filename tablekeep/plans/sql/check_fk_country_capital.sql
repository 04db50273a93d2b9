SELECT code, capital FROM country c
WHERE capital IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.capital)
