-- Every item of every catalogue page as JSON.
-- uses: catalog_page_items
SELECT page_id, brand_id, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item
FROM catalog_page_items
