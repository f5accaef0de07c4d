WITH weekly AS (
    SELECT category_id, date_trunc('week', collected_at)::DATE AS week_start, price_amount
    FROM catalog_listings
    WHERE id IS NOT NULL AND price_currency = 'EUR' AND isfinite(price_amount) AND price_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY category_id, week_start, id ORDER BY collected_at DESC, row_id DESC) = 1
), weeks AS (
    SELECT category_id, week_start, count(*) AS listing_count, median(price_amount) AS median_price
    FROM weekly
    GROUP BY ALL
)
SELECT this.*,
       this.median_price / max(other.median_price) FILTER (other.week_start = this.week_start - 7)
           AS week_ratio,
       avg(other.median_price) AS four_week_price
FROM weeks AS this
JOIN weeks AS other
  ON other.category_id = this.category_id
 AND other.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY 1, 2, 3, 4
