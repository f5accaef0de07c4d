-- uses: current_search_listings
SELECT brand_id, parent_cat, count(*) AS listing_count, count(sold_on) AS sold_count,
       sold_count / listing_count AS sell_through_rate,
       median(sold_on - created_at::DATE) FILTER (sold_on >= created_at::DATE) AS median_days_to_sale
FROM current_search_listings
LEFT JOIN (SELECT id, min(snapshot_date) AS sold_on FROM search_snapshots WHERE sold GROUP BY id)
    USING (id)
GROUP BY brand_id, parent_cat
