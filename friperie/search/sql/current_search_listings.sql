-- The latest row of each listing.
SELECT * FROM search_snapshots
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_id DESC) = 1
