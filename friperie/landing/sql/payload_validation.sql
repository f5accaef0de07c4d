-- uses: catalog_page_items, search_page_items
SELECT market, page_id, brand_id,
       CASE WHEN payload IS NULL OR payload = '' THEN 'missing'
            WHEN NOT json_valid(payload) THEN 'corrupt'
            WHEN items IS NULL THEN 'no_items'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       len(items)::INTEGER AS item_count,
       CASE WHEN verdict IN ('corrupt', 'no_items') THEN left(payload, 200) END AS preview
FROM (
    SELECT 'catalog' AS market, page_id, brand_id, payload, items
    FROM catalog_pages JOIN catalog_page_items USING (page_id, brand_id)
    UNION ALL
    SELECT 'search', page_id, brand_id, payload, items
    FROM search_pages JOIN search_page_items USING (page_id, brand_id)
)
