-- uses: current_search_listings
WITH wanted AS (
    SELECT 'https://www.search-market.example' || link AS url, count(*) AS listing_count,
           max(snapshot_date) AS last_seen_date
    FROM current_search_listings
    WHERE link IS NOT NULL AND sold IS NOT TRUE
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT fetched_at) FROM detail_pages WHERE url = wanted.url) AS attempts
FROM wanted
WHERE url NOT IN (SELECT url FROM detail_pages WHERE html IS NOT NULL)
