-- uses: shop_products
SELECT page_id, product_pos, brand_id, try_cast(product ->> '$.id' AS BIGINT) AS product_id,
       concat('https://', shop_domain, '/products/', product ->> '$.slug') AS product_url,
       coalesce(['https://' || shop_domain || path
                 FOR path IN json_extract_string(product, '$.choices[*]."@id"') IF path <> ''], [])
           AS article_urls
FROM shop_products
