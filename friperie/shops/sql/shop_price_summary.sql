-- uses: shop_article_export
SELECT run_id, brand_id, sub_category,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur,
       round_even(sum(round(price_eur * 100)) / count(*), 0) / 100 AS avg_price_eur,
       count(*) AS product_count
FROM shop_article_export
WHERE sub_category IS NOT NULL
GROUP BY ALL
