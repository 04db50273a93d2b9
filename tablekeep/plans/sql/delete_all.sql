WITH flags AS (
  SELECT 'city' AS table_name,
         EXISTS (SELECT 1 FROM country WHERE capital IN (SELECT id FROM city)) AS blocked,
         (SELECT count(*) FROM city) AS n
  UNION ALL
  SELECT 'country',
         EXISTS (SELECT 1 FROM city WHERE country_code IN (SELECT code FROM country))
         OR EXISTS (SELECT 1 FROM country_language WHERE country_code IN (SELECT code FROM country)),
         (SELECT count(*) FROM country)
  UNION ALL
  SELECT 'country_language', false, (SELECT count(*) FROM country_language)
)
SELECT table_name, blocked, CAST(CASE WHEN blocked THEN n ELSE 0 END AS BIGINT) AS remaining FROM flags
