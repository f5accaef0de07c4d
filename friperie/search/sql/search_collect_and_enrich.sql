-- uses: search_category_collection, page_conditions
SELECT page_id, pos, run_id, brand_id, snapshot_date, page_no, parent_category, sub_category, id, name,
       price_cents, sold, url, condition,
       id IS NOT NULL AND row_number() OVER (
           PARTITION BY id ORDER BY snapshot_date DESC, page_id DESC, pos DESC
       ) = 1 AS is_current
FROM (SELECT *, 'https://www.search-market.example' || link AS url FROM search_category_collection)
LEFT JOIN page_conditions USING (url)
