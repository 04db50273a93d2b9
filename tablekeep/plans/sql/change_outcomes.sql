WITH once AS (SELECT DISTINCT * FROM city_changes),
flagged AS (
  SELECT change_id, id, changed_at,
         CASE WHEN op IS NULL OR lower(trim(op)) NOT IN ('save', 'delete') OR id IS NULL THEN 'invalid'
              WHEN lower(trim(op)) = 'delete' AND id IN (SELECT capital FROM country WHERE capital IS NOT NULL)
                THEN 'refused' END AS early
  FROM once
),
ranked AS (
  SELECT change_id, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM flagged WHERE early IS NULL
)
SELECT f.change_id, f.id,
       coalesce(f.early, CASE WHEN k.r = 1 THEN 'applied' ELSE 'superseded' END) AS outcome
FROM flagged f LEFT JOIN ranked k ON k.change_id = f.change_id
