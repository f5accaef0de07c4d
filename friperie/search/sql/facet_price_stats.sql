-- uses: current_search_listings
SELECT brand_id, count(*) AS listing_count, count(price_cents) AS price_count,
       min(price_cents) AS min_cents, max(price_cents) AS max_cents,
       sum(price_cents)::BIGINT AS sum_cents, avg(price_cents) AS avg_cents
FROM current_search_listings
GROUP BY ALL
