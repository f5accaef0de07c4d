WITH sightings AS (
    SELECT * FROM catalog_listings
    WHERE id IS NOT NULL AND isfinite(price_amount)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id, collected_at)
), marked AS (
    SELECT *, price_amount IS DISTINCT FROM lag(price_amount) OVER history
              OR price_currency IS DISTINCT FROM lag(price_currency) OVER history AS is_new
    FROM sightings
    WINDOW history AS (PARTITION BY id ORDER BY collected_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY collected_at) AS number
    FROM marked
)
SELECT id, number::INTEGER AS version, price_amount, price_currency, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY id ORDER BY number) AS valid_to,
       count(*) AS sighting_count
FROM numbered
GROUP BY id, number, price_amount, price_currency
