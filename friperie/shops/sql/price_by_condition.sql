-- uses: shop_article_export
WITH cells AS (
    SELECT brand_id, type, lower(article.state) AS stated, price_resale, price_origin, price_offer,
           unnest(['état neuf', 'excellent état', 'très bon état', 'bon état']) AS condition,
           unnest([1, 2, 3, 4]) AS condition_rank
    FROM shop_article_export AS article JOIN article_prices AS record ON record.id = article_id
    WHERE type <> ''
)
SELECT brand_id, type, condition, condition_rank,
       round_even(avg(price_resale) FILTER (stated = condition), 0) / 100 AS price_resale_mean,
       count(price_resale) FILTER (stated = condition) AS price_resale_count,
       round_even(avg(price_origin) FILTER (stated = condition), 0) / 100 AS price_origin_mean,
       count(price_origin) FILTER (stated = condition) AS price_origin_count,
       round_even(avg(price_offer) FILTER (stated = condition), 0) / 100 AS price_offer_mean,
       count(price_offer) FILTER (stated = condition) AS price_offer_count
FROM cells
GROUP BY brand_id, type, condition, condition_rank
