-- uses: shop_products, assembled_shop_pages
WITH choices AS (
    SELECT *, (generate_subscripts(json_extract(product, '$.choices[*]'), 1) - 1)::INTEGER AS choice_pos,
           unnest(json_extract(product, '$.choices[*]')) AS choice
    FROM shop_products
    WHERE page_id IN (SELECT page_id FROM assembled_shop_pages WHERE is_read)
), texts AS (
    SELECT *, map_from_entries([
        (name, if(json_exists(choice, '$.' || name), json_extract_string(choice, '$.' || name), ''))
        FOR name IN ['slug', 'title', 'state', 'size', 'type', 'brand', 'color', 'gender', 'season',
                     'category', 'sub_category', 'collection', 'color_image', 'size_filters',
                     'description', 'information', 'publishedAt']
    ]) AS field
    FROM choices
)
SELECT page_id, product_pos, choice_pos, run_id, brand_id,
       try_cast(product ->> '$.id' AS BIGINT) AS product_id,
       if(json_exists(product, '$.title'), product ->> '$.title', '') AS product_title,
       if(json_exists(product, '$.slug'), product ->> '$.slug', '') AS product_slug,
       concat('https://', shop_domain, '/products/', product_slug) AS product_url,
       shop_domain AS domain,
       try_cast(choice ->> '$.id' AS BIGINT) AS article_id,
       field['slug'] AS article_slug,
       field['title'] AS article_title,
       coalesce('https://' || shop_domain || nullif(choice ->> '$."@id"', ''), '') AS article_url,
       coalesce(try_cast(choice ->> '$.price' AS BIGINT), 0) / 100 AS price_eur,
       field['state'] AS state, field['size'] AS size, field['type'] AS type,
       field['brand'] AS brand, field['color'] AS color, field['gender'] AS gender,
       field['season'] AS season, field['category'] AS category,
       field['sub_category'] AS sub_category, field['collection'] AS collection,
       field['color_image'] AS color_image, field['size_filters'] AS size_filters,
       field['description'] AS description, field['information'] AS information,
       field['publishedAt'] AS published_at,
       coalesce(json_array_length(choice, '$.photos'), 0)::INTEGER AS photos_count,
       choice ->> '$.photos[0]' AS first_photo
FROM texts
