-- uses: current_catalog_listings
SELECT id, brand_id, category_id, title, round(price_amount * 100)::BIGINT AS price_cents,
       count(*) OVER peers AS peer_count, median(price_cents) OVER peers AS median_cents
FROM current_catalog_listings
WHERE price_currency = 'EUR' AND isfinite(price_amount) AND price_amount > 0
WINDOW peers AS (PARTITION BY brand_id, category_id)
QUALIFY peer_count >= 5 AND price_cents < median_cents / 2
