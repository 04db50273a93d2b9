WITH deletes AS (
  SELECT DISTINCT id FROM city_changes WHERE lower(trim(op)) = 'delete' AND id IS NOT NULL
),
removed AS (
  SELECT id FROM deletes WHERE id NOT IN (SELECT capital FROM country WHERE capital IS NOT NULL)
)
SELECT id, name, country_code, district, population FROM city c
WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.id = c.id)
