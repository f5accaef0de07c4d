-- One row for each article of each complete run in the shops' history, and one for an empty run.
-- Within this statement, the history takes the place of the shop pages.
-- with shop_pages as: shop_history_pages
-- uses: shop_article_export, shop_page_assembly, assembled_shop_pages
WITH runs AS (
    SELECT brand_id, runs.run_id, runs.brand_name, fetched_at AS run_at,
           row_number() OVER (PARTITION BY brand_id ORDER BY fetched_at, runs.run_id, runs.brand_name) AS turn,
           count(*) OVER (PARTITION BY brand_id) AS turns
    FROM shop_page_assembly AS runs
    JOIN assembled_shop_pages AS first USING (run_id, brand_name)
    JOIN (SELECT page_id, fetched_at FROM shop_pages) USING (page_id)
    JOIN brands ON brands.brand_name = lower(runs.brand_name)
    WHERE outcome = 'complete' AND shop_domain IS NOT NULL AND first.page_no = 0
), listed AS (
    SELECT run_id, brand_name, article_id, product_id, article_title, state, price_eur
    FROM shop_article_export JOIN (SELECT page_id, brand_name FROM shop_pages) USING (page_id)
    WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, brand_name, article_id ORDER BY page_id DESC, product_pos DESC, choice_pos DESC
    ) = 1
)
SELECT *, CASE WHEN price_eur > 0 THEN price_eur END AS price
FROM runs LEFT JOIN listed USING (run_id, brand_name)
