SELECT format('{}/{}/{}_p{}.json', brand_id, category_id, strftime(fetched_at, '%Y%m%d_%H%M%S'),
              page_no) AS file_path,
       brand_id, category_id, page_no, date_trunc('second', fetched_at) AS fetched_at,
       strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM catalog_pages
WHERE payload IS NOT NULL
QUALIFY page_id = max(page_id) OVER (PARTITION BY file_path)
