-- The first taxonomy row of each category id.
SELECT * FROM catalog_taxonomy
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY ord) = 1
