WITH dated AS (
    SELECT *, dense_rank() OVER (PARTITION BY brand_id ORDER BY snapshot_date) AS step
    FROM search_snapshots
    WHERE file_kind = 'dated' AND id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY brand_id, snapshot_date, id)
), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY brand_id ORDER BY step) AS previous_date
    FROM (SELECT DISTINCT brand_id, step, snapshot_date FROM dated)
), compared AS (
    SELECT brand_id, step, id, past.price_cents AS old_cents, present.price_cents AS new_cents,
           CASE WHEN past.row_id IS NULL THEN 'added'
                WHEN present.row_id IS NULL THEN 'removed'
                WHEN present.sold AND past.sold IS NOT TRUE THEN 'sold'
                WHEN past.price_cents <> present.price_cents THEN 'repriced' END AS change
    FROM dated AS present
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM dated) AS past USING (brand_id, step, id)
)
SELECT brand_id, snapshot_date, id, previous_date, change, old_cents, new_cents
FROM compared JOIN steps USING (brand_id, step)
WHERE previous_date IS NOT NULL AND change IS NOT NULL
