-- uses: catalog_page_items
WITH first_pages AS (
    SELECT run_id, brand_id, category_id, fetched_at, try_cast(items[1] ->> '$.id' AS BIGINT) AS top_id
    FROM catalog_page_items
    WHERE page_no = 1 AND cats_arg IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id)
), proposals AS (
    SELECT * FROM first_pages
    WHERE top_id IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY brand_id, category_id)
)
SELECT brand_id, category_id,
       coalesce(top_id, saved.last_seen_item_id) AS last_seen_item_id,
       coalesce(fetched_at, saved.updated_at) AS updated_at,
       CASE WHEN top_id IS NULL THEN 'kept'
            WHEN saved.updated_at IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM feed_state AS saved FULL JOIN proposals USING (brand_id, category_id)
