-- uses: assembled_shop_pages
SELECT run_id, brand_name,
       CASE WHEN bool_or(is_read AND len(docs) < page_limit) THEN 'complete'
            WHEN bool_or(is_read AND len(docs) > 0) THEN 'partial' ELSE 'failed' END AS outcome,
       count(*) FILTER (is_read) AS pages_read,
       coalesce(sum(len(docs)) FILTER (is_read), 0)::BIGINT AS product_count,
       count(*) FILTER (NOT is_read) AS pages_ignored
FROM assembled_shop_pages
GROUP BY ALL
