WITH latest AS (
    SELECT * FROM catalog_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY brand_id, category_id, id ORDER BY collected_at DESC, row_id DESC) = 1
)
SELECT brand_id, category_id, id,
       (row_number() OVER (PARTITION BY brand_id, category_id ORDER BY id DESC))::INTEGER AS feed_rank,
       ceil(feed_rank / 96)::INTEGER AS page_no, title, price_amount
FROM latest
QUALIFY feed_rank <= 960
