SELECT id, CAST(count(*) AS BIGINT) AS n FROM city GROUP BY id HAVING count(*) > 1 OR id IS NULL
