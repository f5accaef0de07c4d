-- uses: current_search_listings, page_conditions
SELECT id, brand_id, url, fetched_at, condition
FROM (SELECT *, 'https://www.search-market.example' || link AS url FROM current_search_listings)
LEFT JOIN page_conditions USING (url)
