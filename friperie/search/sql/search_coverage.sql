-- uses: latest_search_pages, search_items
SELECT run_id, brand_id, universe_id, parent_cat_id, category_id, sub_category_id,
       max(facet_count) FILTER (page_no = 0) AS announced,
       count(DISTINCT page_id) FILTER (items IS NOT NULL) AS good_pages,
       count(pos) AS item_count,
       count(DISTINCT try_cast(item ->> '$.id' AS BIGINT)) AS distinct_items,
       CASE WHEN announced > 0 THEN distinct_items / announced END AS coverage,
       CASE WHEN announced IS NOT NULL THEN greatest(announced - 1140, 0) END AS beyond_limit
FROM latest_search_pages LEFT JOIN search_items USING (page_id)
GROUP BY run_id, brand_id, universe_id, parent_cat_id, category_id, sub_category_id
