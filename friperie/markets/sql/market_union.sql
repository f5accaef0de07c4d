-- uses: shop_article_export
SELECT 'catalog' AS market, brand_id, id AS listing_id, title, price_amount AS price,
       price_currency AS currency, size_title AS size, status AS state, favourite_count AS likes,
       NULL::BOOLEAN AS sold
FROM catalog_listings
UNION ALL
SELECT 'search', brand_id, id, name, price_cents / 100, 'EUR', size_label, NULL, likes, sold
FROM search_snapshots
UNION ALL
SELECT 'shop', brand_id, article_id, article_title, price_eur, 'EUR', size, state, NULL, NULL
FROM shop_article_export
