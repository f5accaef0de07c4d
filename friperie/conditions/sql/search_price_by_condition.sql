-- uses: current_search_listings, condition_enrichment
SELECT brand_id, category, step AS condition, condition_rank,
       count(price_cents) FILTER (stated = step) AS price_count,
       round_even(avg(price_cents) FILTER (stated = step), 0) / 100 AS mean_price_eur
FROM (
    SELECT brand_id, category, price_cents, condition AS stated,
           unnest(['état neuf', 'excellent état', 'très bon état', 'bon état']) AS step,
           unnest([1, 2, 3, 4]) AS condition_rank
    FROM current_search_listings JOIN condition_enrichment USING (row_id, brand_id)
    WHERE category IS NOT NULL
)
GROUP BY brand_id, category, step, condition_rank
