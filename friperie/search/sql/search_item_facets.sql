-- uses: search_items
WITH listings AS (
    SELECT arg_max(brand_id, (fetched_at, page_id, pos)) AS brand_id,
           arg_max(item, (fetched_at, page_id, pos)) AS last,
           arg_max(item ->> '$.condition.label', (fetched_at, page_id, pos)) AS condition,
           try_cast(last ->> '$.price.cents' AS BIGINT) AS cents
    FROM search_items JOIN search_pages USING (page_id)
    WHERE try_cast(item ->> '$.id' AS BIGINT) IS NOT NULL
    GROUP BY try_cast(item ->> '$.id' AS BIGINT)
), fields AS (
    SELECT brand_id, cents, unnest([
        {field: 'condition', found: [condition]},
        {field: 'sellerBadge', found: [last ->> '$.seller.badge']},
        {field: 'stock', found: [last ->> '$.stock']},
        {field: 'editorPicks', found: [last ->> '$.editorPicks']},
        {field: 'color', found: last ->> '$.colors.all[*].name'},
        {field: 'discount', found: [coalesce(len(json_keys(last, '$.discount')) > 0, false)::VARCHAR]},
        {field: 'priceRange', found: [list_max(
            [start FOR start IN [0, 5000, 10000, 20000, 50000, 100000] IF start <= cents])::VARCHAR]},
        {field: 'total', found: ['all']}
    ], max_depth := 2)
    FROM listings
)
SELECT brand_id, field, value, count(*) AS listing_count, min(cents) AS min_cents,
       max(cents) AS max_cents, avg(cents) AS avg_cents
FROM (SELECT *, unnest(list_distinct(found)) AS value FROM fields)
GROUP BY ALL
