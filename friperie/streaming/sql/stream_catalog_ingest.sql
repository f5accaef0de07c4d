-- uses: catalog_flatten, first_categories
SELECT brand_id, category_id, id, category_name, page_id, title, price_amount,
       min(fetched_at) OVER listing AS first_seen_at, fetched_at AS last_seen_at,
       count(DISTINCT page_id) OVER listing AS page_count
FROM catalog_flatten JOIN catalog_pages USING (page_id) JOIN first_categories USING (category_id)
WHERE id IS NOT NULL
WINDOW listing AS (PARTITION BY brand_id, category_id, id)
QUALIFY row_number() OVER (listing ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
