-- uses: current_catalog_listings
SELECT brand_id, count(*) AS listing_count, count(DISTINCT user_id) AS seller_count,
       first(user_id ORDER BY share DESC, user_id) AS top_user_id, max(share) AS top_share,
       avg(share) AS concentration, count(*) FILTER (user_business) / count(*) AS business_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY brand_id, user_id) / count(*) OVER (PARTITION BY brand_id)
        AS share
    FROM current_catalog_listings
    WHERE user_id IS NOT NULL
)
GROUP BY brand_id
