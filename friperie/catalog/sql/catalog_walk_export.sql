-- uses: catalog_page_items, catalog_flatten, first_categories
WITH fetched AS (
    SELECT * FROM catalog_page_items
    WHERE cats_arg IS NULL AND page_no BETWEEN 1 AND 10
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
), unbroken AS (
    SELECT * FROM fetched JOIN first_categories USING (category_id)
    WHERE len(items) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id, brand_id, category_id ORDER BY page_no)
)
SELECT run_id, brand_id, row_number() OVER (walk ORDER BY ord, page_no, pos) - 1 AS row_no,
       brand_id || '_' || count(DISTINCT page_id) OVER walk AS export_name,
       category_id, nullif(category_name, '') AS category_name, id, nullif(title, '') AS title,
       price_amount, nullif(price_currency, '') AS price_currency, total_item_price_amount,
       view_count, nullif(status, '') AS status, user_id, user_business,
       nullif(photo_url, '') AS photo_url,
       nullif(item_box_accessibility_label, '') AS item_box_accessibility_label, search_score
FROM unbroken JOIN catalog_flatten USING (page_id)
WINDOW walk AS (PARTITION BY run_id, brand_id)
