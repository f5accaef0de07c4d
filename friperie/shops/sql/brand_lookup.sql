SELECT DISTINCT run_id, typed.brand_name,
       CASE WHEN brand_id IS NULL THEN 'unknown' WHEN shop_domain IS NULL THEN 'no_shop'
            ELSE 'ok' END AS outcome,
       brand_id, shop_domain, replace(catalog_link, '/', '') AS brand_slug,
       replace(brand_slug, '-', '%20') AS link_label
FROM shop_pages AS typed LEFT JOIN brands ON brands.brand_name = lower(typed.brand_name)
