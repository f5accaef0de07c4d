-- uses: current_catalog_listings, first_categories
SELECT search_name, id, brand_id, title, size_title, status, price_amount
FROM (
    SELECT 'dresses' AS search_name, * FROM current_catalog_listings
    WHERE contains(lower(title), 'robe') AND size_title IN ('S', 'M', '38')
    UNION ALL
    SELECT 'unused_bags', * FROM current_catalog_listings
    WHERE status IN ('Neuf, étiquette attachée', 'Jamais servi') AND category_id IN (
        SELECT category_id FROM first_categories
        WHERE category_name IN ('Sac bandoulière', 'Sac seau', 'Sac besace'))
    UNION ALL
    SELECT 'ecru', * FROM current_catalog_listings WHERE contains(lower(title), 'écru')
)
