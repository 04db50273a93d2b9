WITH c AS (
  SELECT continent, region, population::DOUBLE AS people, gnp, gnp_old,
    CASE WHEN isfinite(surface_area) THEN surface_area::DOUBLE END AS area,
    CASE WHEN isfinite(life_expectancy) THEN life_expectancy::DOUBLE END AS years,
    (SELECT coalesce(sum(t.population), 0) FROM city t WHERE t.country_code = country.code)::DOUBLE AS urban
  FROM country)
SELECT CASE WHEN grouping(continent) = 1 THEN 'world' WHEN grouping(region) = 1 THEN 'continent' ELSE 'region' END AS level,
  continent, region, count(*) AS countries, coalesce(sum(people), 0)::BIGINT AS population,
  sum(people) FILTER (area IS NOT NULL) / nullif(sum(area) FILTER (people IS NOT NULL), 0) AS density,
  coalesce(sum(gnp), 0)::DECIMAL(20, 2) AS gnp,
  100 * (sum(gnp) FILTER (gnp_old IS NOT NULL) - sum(gnp_old) FILTER (gnp IS NOT NULL))::DOUBLE
    / nullif(sum(gnp_old) FILTER (gnp IS NOT NULL), 0)::DOUBLE AS gnp_growth,
  sum(people * years) / nullif(sum(people) FILTER (years IS NOT NULL), 0) AS life_expectancy,
  100 * sum(urban) FILTER (people IS NOT NULL) / nullif(sum(people), 0) AS urban_percent
FROM c GROUP BY ROLLUP (continent, region)
