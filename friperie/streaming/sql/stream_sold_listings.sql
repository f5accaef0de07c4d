WITH sales AS (
    SELECT * FROM search_snapshots
    WHERE id IS NOT NULL AND sold
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date, row_id) = 1
)
SELECT sales.id, sales.brand_id, sales.snapshot_date AS sold_date, sales.price_cents AS sold_cents,
       offer.snapshot_date AS last_open_date, offer.price_cents AS last_open_cents
FROM sales
LEFT JOIN search_snapshots AS offer
  ON offer.id = sales.id AND NOT offer.sold AND offer.snapshot_date < sales.snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY sales.id ORDER BY offer.snapshot_date DESC, offer.row_id DESC) = 1
