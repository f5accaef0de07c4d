-- uses: current_search_listings
SELECT id, brand_id, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS sort_rank,
       (sort_rank - 1) // 60 AS page_no
FROM current_search_listings
