-- uses: shop_history_stock
WITH sold AS (
    SELECT brand_id, article_id, max(turn) + 1 AS turn,
           round(100 * arg_min(price, turn))::BIGINT AS first_cents,
           round(100 * arg_max(price, turn))::BIGINT AS cents,
           (SELECT max(price_offer) FROM article_prices WHERE id = article_id) AS cost
    FROM shop_history_stock
    WHERE article_id IS NOT NULL
    GROUP BY brand_id, article_id
)
SELECT brand_id, date_trunc('week', run_at)::DATE AS week_start, count(*) AS sold_count,
       count(cents) AS priced_count, count(*) FILTER (cents < first_cents) AS marked_down_count,
       count(cents - cost) AS costed_count, sum(cents) / 100 AS revenue_eur,
       sum(cents - cost) / 100 AS margin_eur
FROM sold JOIN (SELECT DISTINCT brand_id, turn, run_at FROM shop_history_stock) USING (brand_id, turn)
GROUP BY ALL
