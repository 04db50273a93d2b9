SELECT code, code2, name, continent, CAST(population AS BIGINT) AS population FROM country
