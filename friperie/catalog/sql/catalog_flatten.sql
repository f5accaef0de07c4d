-- uses: catalog_items, catalog_item_numbers
SELECT page_id, pos,
       try_cast(item ->> '$.id' AS BIGINT) AS id,
       item ->> '$.title' AS title,
       numbers['price.amount'] AS price_amount,
       item ->> '$.price.currency_code' AS price_currency,
       try_cast(item ->> '$.is_visible' AS BOOLEAN) AS is_visible,
       item ->> '$.brand_title' AS brand_title,
       item ->> '$.path' AS path,
       item ->> '$.url' AS url,
       try_cast(item ->> '$.promoted' AS BOOLEAN) AS promoted,
       numbers['favourite_count'] AS favourite_count,
       try_cast(item ->> '$.is_favourite' AS BOOLEAN) AS is_favourite,
       numbers['service_fee.amount'] AS service_fee_amount,
       item ->> '$.service_fee.currency_code' AS service_fee_currency,
       numbers['total_item_price.amount'] AS total_item_price_amount,
       item ->> '$.total_item_price.currency_code' AS total_item_price_currency,
       numbers['view_count'] AS view_count,
       item ->> '$.size_title' AS size_title,
       item ->> '$.content_source' AS content_source,
       item ->> '$.status' AS status,
       try_cast(item ->> '$.user.id' AS BIGINT) AS user_id,
       item ->> '$.user.login' AS user_login,
       item ->> '$.user.profile_url' AS user_profile_url,
       try_cast(item ->> '$.user.business' AS BOOLEAN) AS user_business,
       try_cast(item ->> '$.photo.id' AS BIGINT) AS photo_id,
       numbers['photo.width'] AS photo_width,
       numbers['photo.height'] AS photo_height,
       item ->> '$.photo.url' AS photo_url,
       item ->> '$.photo.dominant_color' AS photo_dominant_color,
       try_cast(item ->> '$.photo.is_main' AS BOOLEAN) AS photo_is_main,
       item ->> '$.item_box.first_line' AS item_box_first_line,
       item ->> '$.item_box.second_line' AS item_box_second_line,
       item ->> '$.item_box.accessibility_label' AS item_box_accessibility_label,
       try_cast(item ->> '$.item_box.item_id' AS BIGINT) AS item_box_item_id,
       numbers['search_tracking_params.score'] AS search_score
FROM catalog_items
JOIN (
    SELECT page_id, pos, map_from_entries(list((field, number))) AS numbers
    FROM catalog_item_numbers
    GROUP BY ALL
) USING (page_id, pos)
