-- uses: catalog_flatten
WITH fetched AS (
    SELECT * FROM catalog_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
)
SELECT page_id, pos, run_id, brand_id, category_id, id, title,
       count(*) FILTER (id = last_seen_item_id) OVER scan > 0 AS reached
FROM fetched JOIN catalog_flatten USING (page_id) LEFT JOIN feed_state USING (brand_id, category_id)
WINDOW scan AS (PARTITION BY run_id, brand_id, category_id)
QUALIFY count(*) FILTER (id = last_seen_item_id) OVER (scan ORDER BY page_no, pos) = 0
