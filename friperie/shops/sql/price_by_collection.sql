-- uses: shop_article_export
SELECT brand_id, collection,
       round_even(avg(price_resale), 0) / 100 AS price_resale_mean,
       count(price_resale) AS price_resale_count,
       round_even(avg(price_origin), 0) / 100 AS price_origin_mean,
       count(price_origin) AS price_origin_count,
       round_even(avg(price_offer), 0) / 100 AS price_offer_mean,
       count(price_offer) AS price_offer_count
FROM shop_article_export JOIN article_prices ON id = article_id
WHERE collection <> ''
GROUP BY ALL
