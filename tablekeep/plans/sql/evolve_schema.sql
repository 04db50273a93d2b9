WITH records AS {{json_source}}
SELECT response_id, received_at, pos, type_errors, code, name, continent,
       CAST(NULL AS VARCHAR) AS region, CAST(NULL AS FLOAT) AS surface_area,
       CAST(NULL AS SMALLINT) AS indep_year, population, CAST(NULL AS FLOAT) AS life_expectancy,
       CAST(NULL AS DECIMAL(10,2)) AS gnp, CAST(NULL AS DECIMAL(10,2)) AS gnp_old,
       CAST(NULL AS VARCHAR) AS local_name, CAST(NULL AS VARCHAR) AS government_form,
       CAST(NULL AS VARCHAR) AS head_of_state, CAST(NULL AS BIGINT) AS capital, code2
FROM records
