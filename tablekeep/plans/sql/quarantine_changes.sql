SELECT DISTINCT change_id,
       CASE WHEN op IS NULL OR lower(trim(op)) NOT IN ('save', 'delete') THEN 'op' ELSE 'id' END AS reason
FROM city_changes
WHERE op IS NULL OR lower(trim(op)) NOT IN ('save', 'delete') OR id IS NULL
