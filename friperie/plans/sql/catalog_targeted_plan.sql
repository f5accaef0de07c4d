-- uses: category_argument_expand
WITH runs AS (
    SELECT run_id, brand_id, cats_arg, floor(epoch(date_trunc('second', min(fetched_at))))::BIGINT AS time
    FROM catalog_pages
    GROUP BY ALL
)
SELECT run_id, brand_id, cats_arg, pos, page_no::INTEGER AS page_no, category_id,
       format('page={}&per_page=96&time={}&search_text=&catalog_ids={}&order=newest_first'
              || '&catalog_from=0&size_ids=&brand_ids={}&status_ids=&color_ids=&material_ids=',
              page_no, time, category_id, brand_id) AS query_string,
       last_seen_item_id AS stop_at_id
FROM runs JOIN category_argument_expand USING (run_id, cats_arg)
LEFT JOIN feed_state USING (brand_id, category_id), generate_series(1, 10) AS pages(page_no)
