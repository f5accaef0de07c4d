-- uses: current_shop_articles
SELECT brand_id, type, count(*) AS pair_count, sum(price_resale) / sum(price_origin) AS retention,
       sum(price_resale - price_offer) / sum(price_resale) FILTER (price_offer IS NOT NULL) AS margin
FROM current_shop_articles JOIN (SELECT DISTINCT * FROM article_prices) ON id = article_id
WHERE price_resale > 0 AND price_origin > 0 AND type <> ''
GROUP BY ALL
