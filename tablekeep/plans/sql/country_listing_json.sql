SELECT code,
       CAST(json_object('code', code, 'code2', code2, 'name', name, 'continent', continent,
                        'population', CAST(population AS BIGINT)) AS VARCHAR) AS json
FROM country
