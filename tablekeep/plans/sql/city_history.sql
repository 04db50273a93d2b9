WITH changes AS (
  SELECT DISTINCT ON (change_id) * REPLACE (lower(trim(op, ' ')) AS op) FROM city_changes),
applied AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
  FROM changes
  WHERE id IS NOT NULL AND (op = 'save' OR
    (op = 'delete' AND id NOT IN (SELECT capital FROM country WHERE capital IS NOT NULL))))
SELECT id, name, country_code, district, population, changed_at AS valid_from, valid_to
FROM applied WHERE op = 'save' AND (valid_to IS NULL OR valid_to > changed_at)
UNION ALL
SELECT id, name, country_code, district, population, NULL,
  (SELECT min(changed_at) FROM applied a WHERE a.id = c.id)
FROM city c
