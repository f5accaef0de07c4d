-- Every search page with its items (null without an items array) and its brand facet's count.
SELECT * EXCLUDE (payload, body),
       CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END AS items,
       CASE WHEN json_type(body, '$.facets.fields.brand[0].count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.facets.fields.brand[0].count' AS BIGINT) END AS facet_count
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM search_pages)
