SELECT code, CAST(count(*) AS BIGINT) AS n FROM country GROUP BY code HAVING count(*) > 1 OR code IS NULL
