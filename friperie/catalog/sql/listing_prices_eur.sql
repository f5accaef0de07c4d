WITH rates AS (
    SELECT currency, rate_date, arg_max(eur_per_unit, rate_id) AS rate
    FROM exchange_rates
    WHERE eur_per_unit > 0 AND isfinite(eur_per_unit) AND currency != 'EUR'
    GROUP BY ALL
)
SELECT row_id, id, price_amount, price_currency, rate_date,
       CASE WHEN price_currency = 'EUR' THEN 1 ELSE rate END AS eur_per_unit,
       CASE WHEN isfinite(price_amount * eur_per_unit) THEN price_amount * eur_per_unit END AS price_eur
FROM catalog_listings
ASOF LEFT JOIN rates ON price_currency = currency AND collected_at::DATE >= rate_date
