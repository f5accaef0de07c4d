WITH walk AS (
    SELECT brand_id, unnest((SELECT list(place) FROM catalog_taxonomy AS place), recursive := true)
    FROM (SELECT DISTINCT brand_id FROM catalog_listings)
)
SELECT brand_id, ord, category_id, category_name, count(row_id) AS item_count,
       item_count // 96 AS estimated_pages, item_count > 0 AS success
FROM walk LEFT JOIN catalog_listings USING (brand_id, category_id)
GROUP BY brand_id, ord, category_id, category_name
