SELECT DISTINCT c.id, EXISTS (SELECT 1 FROM city t WHERE t.id = c.id) AS found
FROM city_changes c WHERE c.id IS NOT NULL
