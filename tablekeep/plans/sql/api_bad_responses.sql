SELECT response_id, received_at, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'not_array' END AS problem
FROM api_responses
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
