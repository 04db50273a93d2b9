SELECT id, name, country_code, district, population FROM city
WHERE id IN (SELECT id FROM city_changes WHERE id IS NOT NULL)
