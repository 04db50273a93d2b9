SELECT DISTINCT c.change_id, c.id, k.code AS referenced_by
FROM city_changes c JOIN country k ON k.capital = c.id
WHERE lower(trim(c.op)) = 'delete' AND c.id IS NOT NULL
