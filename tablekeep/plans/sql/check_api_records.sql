WITH records AS {{json_source}},
flagged AS (
  SELECT response_id, pos,
         list_filter([
           CASE WHEN len(type_errors) > 0 THEN 'type' END,
           CASE WHEN code IS NULL OR code2 IS NULL OR name IS NULL OR continent IS NULL OR population IS NULL
                THEN 'not_null' END,
           CASE WHEN length(rtrim(code, ' ')) > 3 OR length(rtrim(code2, ' ')) > 2 THEN 'width' END,
           CASE WHEN continent IS NOT NULL AND continent NOT IN
                ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
                THEN 'check_continent' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM records
)
SELECT response_id, pos, problems FROM flagged WHERE len(problems) > 0
