SELECT category_id, collected_at::DATE AS seen_date, count(*) AS row_count,
       min(price_amount) AS min_price, max(price_amount) AS max_price, avg(price_amount) AS avg_price
FROM catalog_listings
WHERE price_currency = 'EUR' AND isfinite(price_amount) AND price_amount > 0
GROUP BY ALL
