-- uses: current_catalog_listings, current_search_listings, condition_enrichment
-- uses: current_shop_articles
WITH offers AS (
    SELECT 'catalog' AS market, brand_id, price_amount AS price,
           CASE WHEN contains(lower(status), 'quette') THEN 'état neuf'
                WHEN contains(lower(status), 'jamais') THEN 'excellent état'
                WHEN contains(lower(status), 'très') THEN 'très bon état'
                WHEN regexp_matches(lower(status), 'bon|correct') THEN 'bon état' END AS condition
    FROM current_catalog_listings
    WHERE price_currency = 'EUR'
    UNION ALL
    SELECT 'search', brand_id, price_cents / 100, condition
    FROM current_search_listings JOIN condition_enrichment USING (row_id, brand_id)
    UNION ALL
    SELECT 'shop', brand_id, price_eur, lower(state) FROM current_shop_articles
)
SELECT brand_id, condition,
       count(*) FILTER (market = 'catalog') AS catalog_count,
       median(price) FILTER (market = 'catalog') AS catalog_median,
       count(*) FILTER (market = 'search') AS search_count,
       median(price) FILTER (market = 'search') AS search_median,
       count(*) FILTER (market = 'shop') AS shop_count,
       median(price) FILTER (market = 'shop') AS shop_median
FROM offers
WHERE condition IN ('état neuf', 'excellent état', 'très bon état', 'bon état')
  AND isfinite(price) AND price > 0
GROUP BY ALL
