WITH readable AS (
  SELECT response_id, received_at, body FROM api_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
  SELECT response_id, received_at, CAST(g.i AS INTEGER) AS pos,
         json_extract(body, '$[' || CAST(g.i AS VARCHAR) || ']') AS el
  FROM readable, LATERAL (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i) g
),
objects AS (
  SELECT *,
         json_type(el, '$.code') AS t_code, json_type(el, '$.code2') AS t_code2,
         json_type(el, '$.name') AS t_name, json_type(el, '$.continent') AS t_continent,
         json_type(el, '$.population') AS t_population,
         TRY_CAST(json_extract_string(el, '$.population') AS BIGINT) AS n_population
  FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT response_id, received_at, pos,
       CASE WHEN t_code = 'VARCHAR' THEN json_extract_string(el, '$.code') END AS code,
       CASE WHEN t_code2 = 'VARCHAR' THEN json_extract_string(el, '$.code2') END AS code2,
       CASE WHEN t_name = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS name,
       CASE WHEN t_continent = 'VARCHAR' THEN json_extract_string(el, '$.continent') END AS continent,
       CASE WHEN t_population IN ('BIGINT', 'UBIGINT') THEN n_population END AS population,
       list_filter([
         CASE WHEN t_code NOT IN ('VARCHAR', 'NULL') THEN 'code' END,
         CASE WHEN t_code2 NOT IN ('VARCHAR', 'NULL') THEN 'code2' END,
         CASE WHEN t_name NOT IN ('VARCHAR', 'NULL') THEN 'name' END,
         CASE WHEN t_continent NOT IN ('VARCHAR', 'NULL') THEN 'continent' END,
         CASE WHEN t_population NOT IN ('NULL') AND NOT (t_population IN ('BIGINT', 'UBIGINT') AND n_population IS NOT NULL)
              THEN 'population' END
       ], lambda x: x IS NOT NULL) AS type_errors
FROM objects
