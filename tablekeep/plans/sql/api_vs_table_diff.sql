WITH latest AS {{api_latest_country}},
api_side AS (SELECT DISTINCT code FROM latest),
table_side AS (SELECT DISTINCT code FROM country),
pairs AS (
  SELECT t.code,
         bool_or(t.code2 IS DISTINCT FROM a.code2) AS d_code2,
         bool_or(t.name IS DISTINCT FROM a.name) AS d_name,
         bool_or(t.continent IS DISTINCT FROM a.continent) AS d_continent,
         bool_or(CAST(t.population AS BIGINT) IS DISTINCT FROM a.population) AS d_population
  FROM country t JOIN latest a ON a.code = t.code
  GROUP BY t.code
),
codes AS (SELECT code FROM api_side UNION SELECT code FROM table_side)
SELECT c.code,
       c.code IN (SELECT code FROM api_side) AS in_api,
       c.code IN (SELECT code FROM table_side) AS in_table,
       CASE WHEN p.code IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN d_code2 THEN 'code2' END, CASE WHEN d_name THEN 'name' END,
                              CASE WHEN d_continent THEN 'continent' END,
                              CASE WHEN d_population THEN 'population' END], lambda x: x IS NOT NULL) END AS differs
FROM codes c LEFT JOIN pairs p ON p.code = c.code
WHERE p.code IS NULL OR d_code2 OR d_name OR d_continent OR d_population
