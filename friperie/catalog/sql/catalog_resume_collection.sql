-- uses: catalog_page_items, catalog_flatten, first_categories
WITH resume AS (
    SELECT brand_id, ord AS resume_ord
    FROM (SELECT brand_id, arg_max(category_id, row_id) AS category_id FROM catalog_listings GROUP BY 1)
    JOIN first_categories USING (category_id)
), fetched AS (
    SELECT * FROM catalog_page_items
    WHERE cats_arg IS NULL AND page_no BETWEEN 1 AND 10
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
), unbroken AS (
    SELECT * FROM fetched
    WHERE len(items) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id, brand_id, category_id ORDER BY page_no)
), combined AS (
    SELECT 'saved' AS origin, row_id AS source_id, 0 AS pos, brand_id, category_id, id, title
    FROM catalog_listings
    UNION ALL
    SELECT 'new', page_id, pos, brand_id, category_id, id, title
    FROM unbroken LEFT JOIN resume USING (brand_id) JOIN catalog_flatten USING (page_id)
    WHERE EXISTS (
        SELECT 1 FROM catalog_taxonomy AS place
        WHERE place.category_id = unbroken.category_id AND place.ord >= coalesce(resume_ord, place.ord)
    )
)
SELECT origin, source_id, pos, brand_id, category_id, category_name, id, title
FROM combined LEFT JOIN first_categories USING (category_id)
