SELECT id, name, country_code, district, population FROM city WHERE id = 1
