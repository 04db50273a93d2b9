WITH valid AS (
  SELECT *, lower(trim(op)) AS kind FROM city_changes
  WHERE lower(trim(op)) IN ('save', 'delete') AND id IS NOT NULL
),
applied AS (
  SELECT * FROM valid
  WHERE NOT (kind = 'delete' AND id IN (SELECT capital FROM country WHERE capital IS NOT NULL))
),
last_change AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS r FROM applied
)
SELECT id, name, country_code, district, population FROM city c
WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.id = c.id)
UNION ALL
SELECT id, name, country_code, district, population FROM last_change WHERE r = 1 AND kind = 'save'
