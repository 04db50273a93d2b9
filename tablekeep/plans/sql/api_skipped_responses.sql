WITH problems AS {{api_bad_responses}}
SELECT problem, CAST(count(*) AS BIGINT) AS responses FROM problems GROUP BY problem
