SELECT id,
       CAST(json_object('id', id, 'name', name, 'country_code', country_code,
                        'district', district, 'population', population) AS VARCHAR) AS json
FROM city
