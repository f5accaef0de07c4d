-- uses: search_items
WITH objects AS (
    SELECT fetched_at::DATE AS fetch_date, item, count(*) OVER (PARTITION BY fetch_date) AS day_total
    FROM search_items JOIN search_pages USING (page_id)
    WHERE json_type(item) = 'OBJECT'
), members AS (
    SELECT fetch_date, day_total, unnest(json_keys(item)) AS field,
           unnest(json_type(item, '$.*')) AS kind
    FROM objects
), counted AS (
    SELECT fetch_date, day_total, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS item_count
    FROM members
    GROUP BY ALL
)
SELECT fetch_date, field, json_type, item_count, item_count / day_total AS share,
       min(fetch_date) OVER (PARTITION BY field, json_type) AS first_date
FROM counted
