-- uses: current_catalog_listings
SELECT brand_id, category_id, price_currency,
       min(price) AS price_amount_min, max(price) AS price_amount_max,
       avg(price) AS price_amount_mean, count(price) AS price_amount_count,
       min(favourite_count) AS favourite_count_min, max(favourite_count) AS favourite_count_max,
       avg(favourite_count) AS favourite_count_mean, count(favourite_count) AS favourite_count_count,
       min(view_count) AS view_count_min, max(view_count) AS view_count_max,
       avg(view_count) AS view_count_mean, count(view_count) AS view_count_count
FROM (SELECT *, nullif(price_amount, 'NaN'::DOUBLE) AS price FROM current_catalog_listings)
WHERE price_currency IS NOT NULL
GROUP BY ALL
