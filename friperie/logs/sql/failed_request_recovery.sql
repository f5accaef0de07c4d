-- uses: named_log_files, catalog_page_items
WITH failures AS (
    SELECT file_path,
           try_cast(regexp_extract(lines[2], '[?&]brand_ids=([^&#]*)', 1) AS BIGINT) AS brand_id,
           try_cast(regexp_extract(lines[2], '[?&]catalog_ids=([^&#]*)', 1) AS BIGINT) AS category_id,
           try_cast(regexp_extract(lines[2], '[?&]page=([^&#]*)', 1) AS INTEGER) AS page_no,
           status, logged_at
    FROM named_log_files
    WHERE status >= 400 AND starts_with(lines[2], 'URL: ')
)
SELECT file_path, brand_id, category_id, page_no, status, logged_at,
       min(fetched_at) FILTER (fetched_at >= logged_at AND items IS NOT NULL) AS recovered_at,
       date_diff('second', logged_at, recovered_at) AS delay_seconds
FROM failures LEFT JOIN catalog_page_items USING (brand_id, category_id, page_no)
WHERE brand_id IS NOT NULL AND category_id IS NOT NULL AND page_no IS NOT NULL
GROUP BY file_path, brand_id, category_id, page_no, status, logged_at
