-- Every item of every search page as JSON.
-- uses: search_page_items
SELECT page_id, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item
FROM search_page_items
