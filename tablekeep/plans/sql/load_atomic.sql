WITH counts AS (
  SELECT 'city' AS table_name, 'not_null' AS rule, (SELECT count(*) FROM ({{check_not_null_city}})) AS violations
  UNION ALL SELECT 'city', 'primary_key', (SELECT count(*) FROM ({{check_pk_city}}))
  UNION ALL SELECT 'city', 'foreign_key_country_code', (SELECT count(*) FROM ({{check_fk_city_country}}))
  UNION ALL SELECT 'country', 'not_null', (SELECT count(*) FROM ({{check_not_null_country}}))
  UNION ALL SELECT 'country', 'check_continent', (SELECT count(*) FROM ({{check_continent_domain}}))
  UNION ALL SELECT 'country', 'primary_key', (SELECT count(*) FROM ({{check_pk_country}}))
  UNION ALL SELECT 'country', 'foreign_key_capital', (SELECT count(*) FROM ({{check_fk_country_capital}}))
  UNION ALL SELECT 'country_language', 'not_null', (SELECT count(*) FROM ({{check_not_null_language}}))
  UNION ALL SELECT 'country_language', 'primary_key', (SELECT count(*) FROM ({{check_pk_language}}))
  UNION ALL SELECT 'country_language', 'foreign_key_country_code', (SELECT count(*) FROM ({{check_fk_language_country}}))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations,
       (SELECT max(violations) FROM counts) = 0 AS published
FROM counts
