-- uses: catalog_page_items
WITH fetched AS (
    SELECT * FROM catalog_page_items
    WHERE page_no BETWEEN 1 AND 10
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, brand_id, category_id, page_no)
), scans AS (
    SELECT run_id, brand_id, category_id,
           coalesce(list(page_no) FILTER (len(items) > 0), []) AS filled
    FROM fetched
    GROUP BY ALL
), stops AS (
    SELECT *, [page FOR page IN range(1, 12) IF NOT list_contains(filled, page)][1] AS stop
    FROM scans
)
SELECT run_id, brand_id, category_id,
       CASE WHEN stop = 11 THEN 'page_limit'
            WHEN count(*) FILTER (page_no = stop) = 0 THEN 'not_fetched'
            WHEN count(items) FILTER (page_no = stop) = 1 THEN 'exhausted'
            ELSE 'unreadable' END AS outcome,
       stop - 1 AS pages_read,
       coalesce(sum(len(items)) FILTER (page_no < stop), 0)::BIGINT AS items_read,
       coalesce(sum(len(items)) FILTER (page_no > stop), 0)::BIGINT AS items_stranded
FROM fetched JOIN stops USING (run_id, brand_id, category_id)
GROUP BY run_id, brand_id, category_id, stop
