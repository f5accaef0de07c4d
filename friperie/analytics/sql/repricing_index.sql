WITH weekly AS (
    SELECT category_id, id, date_trunc('week', collected_at)::DATE AS week_start,
           arg_max(price_amount, (collected_at, row_id)) AS price
    FROM catalog_listings
    WHERE id IS NOT NULL AND price_currency = 'EUR' AND price_amount > 0 AND isfinite(price_amount)
    GROUP BY ALL
), links AS (
    SELECT category_id, later.week_start, count(*) AS matched_count,
           count(*) FILTER (later.price < earlier.price) AS reduced_count,
           geomean(later.price / earlier.price) AS week_ratio
    FROM weekly AS later JOIN weekly AS earlier USING (category_id, id)
    WHERE later.week_start = earlier.week_start + 7
    GROUP BY ALL
)
SELECT *, product(week_ratio) OVER (PARTITION BY category_id ORDER BY week_start) AS price_index
FROM links
