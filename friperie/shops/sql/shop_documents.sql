-- Every shop page with its shape and its documents; a failed page has none.
WITH shaped AS (
    SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN 'list'
                   WHEN json_exists(body, '$.results') THEN 'results'
                   WHEN json_exists(body, '$.hits') THEN 'hits'
                   WHEN json_type(body) = 'OBJECT' THEN 'object' END AS shape
    FROM (
        SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS body
        FROM shop_pages
    )
), listed AS (
    SELECT *, CASE shape WHEN 'list' THEN body WHEN 'object' THEN '[' || body || ']'
                         ELSE json_extract(body, '$.' || shape)::VARCHAR END AS found
    FROM shaped
)
SELECT page_id, run_id, brand_name, page_no, page_limit, shape,
       CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS docs,
       try_cast(CASE shape WHEN 'results' THEN body ->> '$.total'
                           WHEN 'hits' THEN body ->> '$.estimatedTotalHits' END AS BIGINT) AS stated
FROM listed
