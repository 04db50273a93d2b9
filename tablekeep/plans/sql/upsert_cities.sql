WITH saves AS (
  SELECT * FROM city_changes WHERE lower(trim(op)) = 'save' AND id IS NOT NULL
),
winner AS (
  SELECT id, name, country_code, district, population,
         row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM saves
)
SELECT id, name, country_code, district, population FROM city c
WHERE NOT EXISTS (SELECT 1 FROM saves s WHERE s.id = c.id)
UNION ALL
SELECT id, name, country_code, district, population FROM winner WHERE r = 1
