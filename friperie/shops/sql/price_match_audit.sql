-- uses: shop_article_export
WITH exported AS (
    SELECT article_id, count(*) AS articles FROM shop_article_export GROUP BY ALL
), priced AS (
    SELECT id AS article_id, count(*) AS records,
           count(DISTINCT [price_resale, price_origin, price_offer]) AS variants
    FROM article_prices
    GROUP BY ALL
)
SELECT article_id, coalesce(articles, 0) AS article_rows, coalesce(records, 0) AS price_rows,
       article_rows * price_rows AS joined_rows, coalesce(variants, 0) AS price_variants,
       CASE WHEN price_rows = 0 THEN 'no_price' WHEN article_rows = 0 THEN 'no_article'
            WHEN price_variants > 1 THEN 'conflict' WHEN joined_rows > 1 THEN 'repeated'
            ELSE 'matched' END AS outcome
FROM exported FULL JOIN priced USING (article_id)
WHERE article_id IS NOT NULL
