WITH target AS (
  SELECT code FROM country WHERE population IS NOT NULL
  ORDER BY population DESC, code ASC LIMIT 1
)
SELECT code, code2, name, continent, CAST(population AS BIGINT) AS population
FROM country WHERE code = (SELECT code FROM target)
