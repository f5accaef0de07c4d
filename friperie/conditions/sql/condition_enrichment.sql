-- uses: page_conditions
SELECT row_id, brand_id, id, url, condition
FROM (SELECT *, 'https://www.search-market.example' || link AS url FROM search_snapshots)
LEFT JOIN page_conditions USING (url)
