SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS VARCHAR) || ' pays' AS label FROM country
