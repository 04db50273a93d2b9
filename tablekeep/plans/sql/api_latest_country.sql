WITH records AS {{json_source}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY received_at DESC, response_id DESC, pos DESC) AS r
  FROM records WHERE code IS NOT NULL
)
SELECT code, code2, name, continent, population, received_at, response_id FROM ranked WHERE r = 1
