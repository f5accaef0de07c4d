-- The eight numeric fields of every item, as written and as a number.
-- uses: catalog_items
SELECT *, CASE WHEN regexp_full_match(
              lower(trim(written)), '[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)')
          THEN try_cast(trim(written) AS DOUBLE) END AS number
FROM (
    SELECT page_id, pos, brand_id, field, json_extract_string(item, '$.' || field) AS written
    FROM (
        SELECT *, unnest(['price.amount', 'service_fee.amount', 'total_item_price.amount',
                          'favourite_count', 'view_count', 'photo.width', 'photo.height',
                          'search_tracking_params.score']) AS field
        FROM catalog_items
    )
)
