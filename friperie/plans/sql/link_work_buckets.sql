SELECT *, row_number() OVER (
    PARTITION BY brand_id, file_kind, snapshot_date, bucket ORDER BY row_id) - 1 AS bucket_pos
FROM (
    SELECT row_id, brand_id, file_kind, snapshot_date,
           'https://www.search-market.example' || link AS url,
           (ntile(3) OVER (PARTITION BY brand_id, file_kind, snapshot_date ORDER BY row_id))::INTEGER
               AS bucket
    FROM search_snapshots
    WHERE link IS NOT NULL
)
