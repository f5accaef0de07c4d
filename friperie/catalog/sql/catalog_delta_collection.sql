-- uses: catalog_page_items, catalog_flatten, first_categories
WITH fetched AS (
    SELECT *, list_transform(items, lambda item: try_cast(item ->> '$.id' AS BIGINT)) AS ids
    FROM catalog_page_items
    WHERE cats_arg IS NOT NULL AND page_no BETWEEN 1 AND 10
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
), unbroken AS (
    SELECT * FROM fetched
    WHERE len(ids) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id, brand_id, category_id ORDER BY page_no)
), scans AS (
    SELECT run_id, brand_id, category_id,
           coalesce(lag(ids[1] IGNORE NULLS) OVER (PARTITION BY brand_id, category_id ORDER BY run_id),
                    last_seen_item_id) AS last_seen
    FROM unbroken LEFT JOIN feed_state USING (brand_id, category_id)
    WHERE page_no = 1
), taken AS (
    SELECT * FROM unbroken JOIN scans USING (run_id, brand_id, category_id)
    QUALIFY page_no <= min(CASE WHEN list_contains(ids, last_seen) THEN page_no ELSE 10 END)
                       OVER (PARTITION BY run_id, brand_id, category_id)
)
SELECT page_id, pos, run_id, brand_id, category_id, category_name, page_no, id, title, price_amount
FROM taken JOIN first_categories USING (category_id) JOIN catalog_flatten USING (page_id)
