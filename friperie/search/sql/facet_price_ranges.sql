-- uses: current_search_listings
SELECT brand_id, from_cents, to_cents,
       count(*) FILTER (price_cents >= from_cents AND (to_cents IS NULL OR price_cents < to_cents))
           AS listing_count
FROM (
    SELECT brand_id, price_cents,
           unnest([0, 5000, 10000, 20000, 50000, 100000])::BIGINT AS from_cents,
           unnest([5000, 10000, 20000, 50000, 100000, NULL])::BIGINT AS to_cents
    FROM current_search_listings
)
GROUP BY ALL
