-- uses: catalog_flatten, first_categories
WITH combined AS (
    SELECT brand_id, category_id, id, 'new' AS origin, fetched_at AS seen_at, page_id AS source_id,
           pos, title, status, user_id, price_amount
    FROM catalog_flatten JOIN catalog_pages USING (page_id) JOIN first_categories USING (category_id)
    UNION ALL
    SELECT brand_id, category_id, id, 'saved', collected_at, row_id, 0, title, status, user_id,
           price_amount
    FROM catalog_listings
)
SELECT brand_id, category_id, id, origin, seen_at, category_name, title, status, user_id, price_amount
FROM combined LEFT JOIN first_categories USING (category_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brand_id, category_id, id ORDER BY origin, seen_at DESC, source_id DESC, pos DESC) = 1
