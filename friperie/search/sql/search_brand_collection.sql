-- uses: latest_search_pages, search_items
SELECT page_id, pos, run_id, brand_id, page_no,
       ceil(sized_count / 60)::BIGINT AS total_pages,
       total_pages >= 16 AS needs_split,
       try_cast(item ->> '$.id' AS BIGINT) AS id,
       item ->> '$.name' AS name,
       item ->> '$.link' AS link,
       try_cast(item ->> '$.price.cents' AS BIGINT) AS price_cents,
       try_cast(item ->> '$.seller.id' AS BIGINT) AS seller_id,
       item ->> '$.condition.label' AS condition_label,
       list_aggregate([picture ->> '$' FOR picture IN json_extract(item, '$.pictures[*]')
                       IF json_type(picture) = 'VARCHAR'], 'string_agg', '; ') AS pictures
FROM latest_search_pages JOIN search_items USING (page_id)
WHERE universe_id IS NULL AND sized_count IS NOT NULL
  AND (page_no = 0 OR (NOT needs_split AND page_no BETWEEN 1 AND total_pages - 1))
