-- uses: current_search_listings
WITH sized AS (
    SELECT brand_id, universe, parent_cat, category, sub_category,
           count(*) OVER (PARTITION BY brand_id) AS in_brand,
           count(*) OVER (PARTITION BY brand_id, universe) AS in_universe,
           count(*) OVER (PARTITION BY brand_id, universe, parent_cat) AS in_parent,
           count(*) OVER (PARTITION BY brand_id, universe, parent_cat, category) AS in_category
    FROM current_search_listings
), placed AS (
    SELECT *, CASE WHEN in_brand <= max_items THEN 0 WHEN in_universe <= max_items THEN 1
                   WHEN in_parent <= max_items THEN 2 WHEN in_category <= max_items THEN 3
                   ELSE 4 END AS depth
    FROM (SELECT *, unnest([900, 60]) AS max_items FROM sized)
)
SELECT max_items, brand_id, depth,
       CASE WHEN depth >= 1 THEN universe END AS universe,
       CASE WHEN depth >= 2 THEN parent_cat END AS parent_cat,
       CASE WHEN depth >= 3 THEN category END AS category,
       CASE WHEN depth >= 4 THEN sub_category END AS sub_category,
       count(*) AS listing_count, count(*) > max_items AS too_large
FROM placed
GROUP BY 1, 2, 3, 4, 5, 6, 7
