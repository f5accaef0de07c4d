-- uses: shop_history_stock
WITH steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY brand_id ORDER BY turn) AS previous_run_id
    FROM (SELECT DISTINCT brand_id, turn, run_id, run_at FROM shop_history_stock)
    QUALIFY previous_run_id IS NOT NULL
), earlier AS (
    SELECT brand_id, turn + 1 AS turn, article_id, price AS old_price_eur, true AS was_listed
    FROM shop_history_stock
), later AS (
    SELECT brand_id, turn, article_id, price AS new_price_eur, true AS is_listed FROM shop_history_stock
)
SELECT brand_id, run_id, run_at, article_id, previous_run_id,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'gone'
            WHEN old_price_eur != new_price_eur THEN 'repriced' END AS change,
       old_price_eur, new_price_eur
FROM earlier FULL JOIN later USING (brand_id, turn, article_id) JOIN steps USING (brand_id, turn)
WHERE change IS NOT NULL AND article_id IS NOT NULL
