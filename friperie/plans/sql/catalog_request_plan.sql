-- uses: first_categories
WITH feeds AS (
    SELECT brand_id, unnest((SELECT list(place) FROM first_categories AS place), recursive := true)
    FROM brands
), sized AS (
    SELECT brand_id, category_id, ord, count(DISTINCT id) AS known_items
    FROM feeds LEFT JOIN catalog_listings USING (brand_id, category_id)
    GROUP BY ALL
), paged AS (
    SELECT *, unnest(generate_series(1, least(10, greatest(1, (known_items + 95) // 96)))) AS page
    FROM sized
)
SELECT brand_id, category_id, page::INTEGER AS page_no, ord, known_items,
       (96 * (page - 1))::INTEGER AS item_offset
FROM paged
