SELECT CAST(count(*) AS BIGINT) AS n FROM city
