-- uses: latest_search_pages
WITH sized AS (
    SELECT page_id, run_id, brand_id, facet_count, ceil(facet_count / 60)::BIGINT AS total_pages,
           CASE WHEN universe_id IS NOT NULL THEN least(total_pages, 19)
                WHEN total_pages < 16 THEN total_pages ELSE 1 END AS planned
    FROM latest_search_pages
    WHERE page_no = 0 AND facet_count IS NOT NULL
)
SELECT page_id AS first_page_id, page::INTEGER AS page_no, run_id, brand_id,
       facet_count AS item_count, total_pages, (60 * page)::INTEGER AS item_offset
FROM (SELECT *, unnest(range(greatest(planned, 1))) AS page FROM sized)
