-- uses: latest_search_pages, search_items, hierarchy_labels
SELECT page_id, pos, run_id, brand_id, started_at::DATE AS snapshot_date, page_no,
       parent_category, sub_category,
       try_cast(item ->> '$.id' AS BIGINT) AS id,
       item ->> '$.name' AS name,
       item ->> '$.link' AS link,
       try_cast(item ->> '$.sold' AS BOOLEAN) AS sold,
       try_cast(item ->> '$.price.cents' AS BIGINT) AS price_cents
FROM latest_search_pages JOIN search_items USING (page_id) JOIN hierarchy_labels USING (page_id)
WHERE universe_id IS NOT NULL AND sized_count IS NOT NULL
  AND (page_no = 0 OR (page_no BETWEEN 1 AND 18 AND page_no < sized_count / 60))
