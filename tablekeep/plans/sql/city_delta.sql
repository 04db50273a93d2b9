WITH before AS (SELECT id, name, country_code, district, population FROM city),
after AS (SELECT id, name, country_code, district, population FROM {{apply_city_changes}} t),
differing AS (
  SELECT id FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
  UNION SELECT id FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)),
old AS (
  SELECT b.id,
    bool_or(b.name IS DISTINCT FROM a.name) AS n, bool_or(b.country_code IS DISTINCT FROM a.country_code) AS c,
    bool_or(b.district IS DISTINCT FROM a.district) AS d, bool_or(b.population IS DISTINCT FROM a.population) AS p
  FROM before b JOIN differing USING (id) LEFT JOIN after a ON a.id = b.id GROUP BY b.id)
SELECT d.id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END AS action,
  CASE WHEN o.id IS NULL OR a.id IS NULL THEN [] ELSE list_filter(
    [CASE WHEN o.n THEN 'name' END, CASE WHEN o.c THEN 'country_code' END,
     CASE WHEN o.d THEN 'district' END, CASE WHEN o.p THEN 'population' END], lambda x: x IS NOT NULL) END AS changed,
  a.name, a.country_code, a.district, a.population
FROM differing d LEFT JOIN old o ON o.id = d.id LEFT JOIN after a ON a.id = d.id
