-- The last fetch of each page, with what a good page 0 says about its request.
-- uses: search_page_items
WITH numbered AS (
    SELECT *, min(page_id) OVER (
        PARTITION BY run_id, brand_id, universe_id, parent_cat_id, category_id, sub_category_id
    ) AS request
    FROM search_page_items
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY request, page_no) AS attempts
    FROM numbered
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request, page_no)
)
SELECT *,
       max(facet_count) FILTER (page_no = 0 AND items IS NOT NULL) OVER whole AS sized_count,
       max(fetched_at) FILTER (page_no = 0) OVER whole AS started_at
FROM latest
WINDOW whole AS (PARTITION BY request)
