SELECT brand_id, category_id, id, row_id, title, price_amount, status,
       min(collected_at) OVER listing AS first_seen_at,
       max(collected_at) OVER listing AS last_seen_at,
       count(*) OVER listing AS row_count,
       count(DISTINCT collected_at) OVER listing AS sighting_count
FROM catalog_listings
WHERE id IS NOT NULL
WINDOW listing AS (PARTITION BY brand_id, category_id, id)
QUALIFY row_number() OVER (listing ORDER BY collected_at DESC, row_id DESC) = 1
