-- uses: catalog_flatten
WITH fetched AS (
    SELECT * FROM catalog_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
)
SELECT run_id, brand_id,
       count(DISTINCT category_id) AS categories_processed,
       count(DISTINCT category_id) FILTER (pos IS NOT NULL) AS categories_with_items,
       (SELECT count(*) FROM catalog_taxonomy) AS total_categories,
       count(DISTINCT page_id) FILTER (pos IS NOT NULL) AS pages_collected,
       count(pos) AS items_collected,
       count(DISTINCT id) AS distinct_items
FROM fetched LEFT JOIN catalog_flatten USING (page_id)
GROUP BY run_id, brand_id
