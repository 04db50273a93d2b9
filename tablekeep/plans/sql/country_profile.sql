SELECT c.code, c.name,
  (SELECT min(t.name) FROM city t WHERE t.id = c.capital) AS capital_name,
  (SELECT count(*) FROM city t WHERE t.country_code = c.code) AS cities,
  (SELECT coalesce(sum(t.population), 0)::BIGINT FROM city t WHERE t.country_code = c.code) AS city_population,
  CASE WHEN c.population <> 0 THEN
    100.0::DOUBLE * (SELECT coalesce(sum(t.population), 0) FROM city t WHERE t.country_code = c.code) / c.population END AS urban_percent,
  (SELECT min(t.name) FROM city t WHERE t.country_code = c.code AND t.population =
    (SELECT max(u.population) FROM city u WHERE u.country_code = c.code AND u.name IS NOT NULL)) AS largest_city,
  coalesce((SELECT list_sort(list(DISTINCT l.language)) FROM country_language l
    WHERE l.country_code = c.code AND l.is_official), []) AS official_languages
FROM country c
