-- The last fetch of each page, and whether its run reads it.
-- uses: shop_documents
SELECT *, docs IS NOT NULL AND page_no = count(*) FILTER (page_no >= 0 AND len(docs) >= page_limit)
    OVER (PARTITION BY run_id, brand_name ORDER BY page_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_read
FROM (
    SELECT * FROM shop_documents
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_name, page_no)
)
