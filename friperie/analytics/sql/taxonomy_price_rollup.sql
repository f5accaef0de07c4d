-- uses: current_search_listings
SELECT depth,
       CASE WHEN depth >= 1 THEN universe END AS universe,
       CASE WHEN depth >= 2 THEN parent_cat END AS parent_cat,
       CASE WHEN depth >= 3 THEN category END AS category,
       CASE WHEN depth >= 4 THEN sub_category END AS sub_category,
       count(*) AS listing_count, count(DISTINCT seller_id) AS seller_count,
       avg(price_cents) / 100 AS avg_price_eur
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM current_search_listings)
GROUP BY 1, 2, 3, 4, 5
