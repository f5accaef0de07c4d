-- uses: current_catalog_listings, first_categories, current_shop_articles
WITH listings AS (
    SELECT brand_id, lower(category_name) AS category, price_amount,
           CASE WHEN contains(lower(status), 'quette') THEN 'état neuf'
                WHEN contains(lower(status), 'jamais') THEN 'excellent état'
                WHEN contains(lower(status), 'très') THEN 'très bon état'
                WHEN regexp_matches(lower(status), 'bon|correct') THEN 'bon état' END AS condition
    FROM current_catalog_listings JOIN first_categories USING (category_id)
    WHERE price_currency = 'EUR' AND price_amount > 0 AND isfinite(price_amount)
      AND category_name <> ''
), articles AS (
    SELECT article_id, brand_id, lower(sub_category) AS category, lower(state) AS condition, price_eur
    FROM current_shop_articles
    WHERE price_eur > 0
), pairs AS (
    SELECT article_id, price_amount,
           unnest([1, 2, 3, 4]) AS closeness,
           unnest(['brand_category_condition', 'brand_category', 'category_condition', 'category'])
               AS basis,
           unnest([a.brand_id = l.brand_id AND a.condition = l.condition, a.brand_id = l.brand_id,
                   a.condition = l.condition, true]) AS comparable
    FROM articles AS a JOIN listings AS l USING (category)
), closest AS (
    SELECT article_id, basis, count(*) AS comparable_count, median(price_amount) AS market_price_eur
    FROM pairs
    WHERE comparable
    GROUP BY article_id, basis, closeness
    HAVING comparable_count >= 5
    QUALIFY closeness = min(closeness) OVER (PARTITION BY article_id)
)
SELECT *, price_eur / market_price_eur AS price_ratio
FROM articles LEFT JOIN closest USING (article_id)
