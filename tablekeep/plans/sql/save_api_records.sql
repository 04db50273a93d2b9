WITH records AS {{json_source}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY received_at DESC, response_id DESC, pos DESC) AS r
  FROM records WHERE code IS NOT NULL
),
latest AS (SELECT code, code2, name, continent, population FROM ranked WHERE r = 1)
SELECT c.code, c.name, c.continent, c.region, c.surface_area, c.indep_year, CAST(c.population AS BIGINT) AS population,
       c.life_expectancy, c.gnp, c.gnp_old, c.local_name, c.government_form, c.head_of_state, c.capital, c.code2
FROM country c WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.code = c.code)
UNION ALL
SELECT c.code, l.name, l.continent, c.region, c.surface_area, c.indep_year, l.population,
       c.life_expectancy, c.gnp, c.gnp_old, c.local_name, c.government_form, c.head_of_state, c.capital, l.code2
FROM country c JOIN latest l ON l.code = c.code
UNION ALL
SELECT l.code, l.name, l.continent, NULL, NULL, NULL, l.population, NULL, NULL, NULL, NULL, NULL, NULL, NULL, l.code2
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM country c WHERE c.code = l.code)
