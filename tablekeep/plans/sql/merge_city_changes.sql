-- The same state as applying the changes to the whole table.
SELECT * FROM {{apply_city_changes}} t
