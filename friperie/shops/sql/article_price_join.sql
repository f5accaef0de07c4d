-- uses: shop_article_export
SELECT run_id, brand_id, article_id, type, lower(article.state) AS state_x, record.state AS state_y,
       price_resale / 100 AS price_resale, price_origin / 100 AS price_origin,
       price_offer / 100 AS price_offer
FROM shop_article_export AS article JOIN article_prices AS record ON record.id = article_id
