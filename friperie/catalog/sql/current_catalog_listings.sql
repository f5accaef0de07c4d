-- The latest sighting of each listing.
SELECT * FROM catalog_listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, row_id DESC) = 1
