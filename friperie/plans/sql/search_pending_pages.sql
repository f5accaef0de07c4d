-- uses: latest_search_pages
WITH sized AS (
    SELECT DISTINCT request, run_id, brand_id, universe_id, parent_cat_id, category_id,
           sub_category_id, coalesce(ceil(sized_count / 60)::BIGINT, 1) AS needed
    FROM latest_search_pages
), planned AS (
    SELECT * EXCLUDE (needed), unnest(range(greatest(1,
        CASE WHEN universe_id IS NOT NULL THEN least(needed, 19) WHEN needed < 16 THEN needed END
    )))::INTEGER AS page_no
    FROM sized
)
SELECT planned.* EXCLUDE (request),
       CASE WHEN attempts IS NULL THEN 'absent' ELSE 'failed' END AS reason,
       coalesce(attempts, 0) AS attempts
FROM planned LEFT JOIN latest_search_pages USING (request, page_no)
WHERE items IS NULL
