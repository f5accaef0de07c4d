SELECT row_id, replace(catalog_link, '/', '') AS brand_slug, snapshot_date, file_kind, id, name,
       price_cents
FROM search_snapshots JOIN brands USING (brand_id)
WHERE brand_slug <> '' AND file_kind IN ('dated', 'full')
QUALIFY file_kind = 'full'
     OR NOT bool_or(file_kind = 'full') OVER (PARTITION BY brand_slug, snapshot_date)
