-- uses: current_search_listings
WITH found AS (
    SELECT * FROM current_search_listings
    WHERE universe = 'Femme' AND parent_cat IN ('Vêtements', 'Sacs') AND NOT sold
)
SELECT 'item' AS section, 'id' AS field, id::VARCHAR AS label,
       (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::DOUBLE AS amount,
       name, price_cents
FROM found
QUALIFY amount <= 60
UNION ALL
SELECT 'facet', field, label, count(*), NULL, NULL
FROM found UNPIVOT (label FOR field IN (country, color, category, size_label))
GROUP BY field, label
UNION ALL
SELECT 'stat', 'price_cents', unnest(['min', 'max', 'avg', 'sum', 'count']),
       unnest([min(price_cents), max(price_cents), avg(price_cents), sum(price_cents),
               count(price_cents)]),
       NULL, NULL
FROM found
UNION ALL
SELECT 'total', 'id', 'count', count(*), NULL, NULL FROM found
