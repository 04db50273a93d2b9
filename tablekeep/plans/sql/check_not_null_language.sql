SELECT country_code, language, 'country_code' AS column_name FROM country_language WHERE country_code IS NULL
UNION ALL SELECT country_code, language, 'language' FROM country_language WHERE language IS NULL
UNION ALL SELECT country_code, language, 'is_official' FROM country_language WHERE is_official IS NULL
UNION ALL SELECT country_code, language, 'percentage' FROM country_language WHERE percentage IS NULL
