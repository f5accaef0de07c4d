-- uses: current_search_listings
SELECT brand_id, field, value, count(*) AS listing_count
FROM (
    SELECT * REPLACE (sold::VARCHAR AS sold, direct_shipping::VARCHAR AS direct_shipping)
    FROM current_search_listings
) UNPIVOT (value FOR field IN (universe, parent_cat, category, sub_category, country, color,
                               size_label, model_name, sold, direct_shipping))
GROUP BY ALL
