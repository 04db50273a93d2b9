WITH people AS (SELECT code, max(population) AS population FROM country GROUP BY code),
spoken AS (
  SELECT country_code AS code, language, bool_or(is_official) AS official,
    max(percentage::DOUBLE) FILTER (WHERE isfinite(percentage)) AS share
  FROM country_language GROUP BY ALL)
SELECT s.language, count(p.code) AS countries,
  count(*) FILTER (WHERE p.code IS NOT NULL AND s.official) AS official_countries,
  coalesce(sum(p.population * s.share / 100), 0) AS speakers
FROM spoken s LEFT JOIN people p ON p.code = s.code GROUP BY s.language
