-- All rows of each brand's latest file.
SELECT * FROM search_snapshots
QUALIFY rank() OVER (
    PARTITION BY brand_id ORDER BY file_kind = 'progress' DESC, snapshot_date DESC, file_kind) = 1
