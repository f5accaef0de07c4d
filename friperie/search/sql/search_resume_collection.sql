-- uses: latest_file_rows, search_category_collection, search_remaining_categories
SELECT 'saved' AS origin, row_id AS source_id, 0 AS pos, brand_id, id, name, price_cents, sub_category
FROM latest_file_rows
UNION ALL
SELECT 'new', page_id, pos, brand_id, id, name, price_cents, sub_category
FROM search_category_collection
WHERE page_id IN (
    SELECT page.page_id
    FROM search_pages AS page
    JOIN search_taxonomy AS place
      ON place.taxonomy = 'full'
     AND place.universe_id IS NOT DISTINCT FROM page.universe_id
     AND place.parent_cat_id IS NOT DISTINCT FROM page.parent_cat_id
     AND string_split(place.category_id, '.')[1]
         IS NOT DISTINCT FROM string_split(page.category_id, '.')[1]
     AND place.sub_category_id IS NOT DISTINCT FROM page.sub_category_id
    LEFT JOIN search_remaining_categories AS remaining
      ON remaining.brand_id = page.brand_id AND remaining.ord = place.ord
    WHERE remaining.ord IS NOT NULL OR page.brand_id NOT IN (SELECT brand_id FROM search_snapshots)
)
