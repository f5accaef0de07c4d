WITH tokens AS (
    SELECT DISTINCT run_id, cats_arg,
           list_transform(string_split(cats_arg, ','), lambda token: trim(token, E' \t\r\n')) AS parts
    FROM catalog_pages
    WHERE cats_arg IS NOT NULL
), lists AS (
    SELECT run_id, cats_arg,
           CASE WHEN lower(trim(cats_arg, E' \t\r\n')) = 'all'
                THEN (SELECT list_sort(list_distinct(list(category_id))) FROM catalog_taxonomy)
                ELSE list_filter(
                    [try_cast(split_part(regexp_replace(part, '^([+-]?)', '\10'), '.', 1) AS BIGINT)
                     FOR part IN parts IF regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)')],
                    lambda id: id IS NOT NULL)
           END AS ids
    FROM tokens
)
SELECT run_id, cats_arg, (generate_subscripts(ids, 1) - 1)::INTEGER AS pos, unnest(ids) AS category_id
FROM lists
