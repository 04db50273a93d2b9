SELECT country_code, language, CAST(count(*) AS BIGINT) AS n FROM country_language
GROUP BY country_code, language
HAVING count(*) > 1 OR country_code IS NULL OR language IS NULL
