-- uses: first_categories
SELECT brand_id, row_id AS last_row_id, category_id, category_name,
       count(*) OVER (PARTITION BY brand_id, category_id) AS category_rows,
       count(*) OVER (PARTITION BY brand_id) AS brand_rows,
       category_rows // 96 AS estimated_pages
FROM catalog_listings LEFT JOIN first_categories USING (category_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY brand_id)
