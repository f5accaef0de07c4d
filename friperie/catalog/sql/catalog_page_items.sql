-- Every catalogue page with its items as a list; null without an items array.
SELECT * EXCLUDE (payload, body),
       CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END AS items
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM catalog_pages)
