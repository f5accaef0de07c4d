-- uses: catalog_page_items, catalog_flatten, first_categories, category_argument_expand
WITH fetched AS (
    SELECT * FROM catalog_page_items
    WHERE page_no BETWEEN 1 AND 10
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
), unbroken AS (
    SELECT * FROM fetched
    WHERE len(items) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id, brand_id, category_id ORDER BY page_no)
), asked AS (
    SELECT DISTINCT run_id, brand_id, category_id
    FROM fetched JOIN category_argument_expand USING (run_id, cats_arg, category_id)
    WHERE page_no = 1
)
SELECT page_id, pos, run_id, brand_id, category_id, category_name, page_no, id, title, user_id,
       price_amount
FROM unbroken
JOIN asked USING (run_id, brand_id, category_id)
JOIN first_categories USING (category_id)
JOIN catalog_flatten USING (page_id)
