-- uses: shop_history_stock
SELECT brand_id, article_id, run_id, run_at, product_id, article_title, state, price_eur,
       min(run_at) OVER (PARTITION BY brand_id, article_id) AS first_seen_at
FROM shop_history_stock
WHERE article_id IS NOT NULL
QUALIFY turn = turns
