WITH places AS (SELECT * FROM search_taxonomy WHERE taxonomy = 'full')
SELECT page_id, string_split(page.category_id, '.')[1] AS category_key,
       (SELECT category FROM places
        WHERE string_split(places.category_id, '.')[1] = string_split(page.category_id, '.')[1]
        ORDER BY ord LIMIT 1) AS parent_category,
       (SELECT places.sub_category FROM places WHERE places.sub_category_id = page.sub_category_id
        ORDER BY ord LIMIT 1) AS sub_category
FROM search_pages AS page
