SELECT row_id, 'no_id' AS rule, brand_id FROM catalog_listings WHERE id IS NULL
UNION ALL
SELECT row_id, 'no_title', brand_id FROM catalog_listings
WHERE title IS NULL OR trim(title, E' \t\r\n') = ''
UNION ALL
SELECT row_id, 'bad_price', brand_id FROM catalog_listings
WHERE price_amount IS NULL OR NOT isfinite(price_amount) OR price_amount <= 0
UNION ALL
SELECT row_id, 'total_mismatch', brand_id FROM catalog_listings
WHERE isfinite(price_amount) AND isfinite(service_fee_amount) AND isfinite(total_item_price_amount)
  AND abs(total_item_price_amount - (price_amount + service_fee_amount)) > 0.005
UNION ALL
SELECT row_id, 'unknown_category', brand_id
FROM catalog_listings ANTI JOIN catalog_taxonomy USING (category_id)
UNION ALL
SELECT row_id, 'repeat', brand_id FROM catalog_listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand_id, category_id, collected_at, id ORDER BY row_id) > 1
