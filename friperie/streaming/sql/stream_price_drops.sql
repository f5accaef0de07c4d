-- uses: catalog_flatten, current_catalog_listings
SELECT page_id, pos, id, page.brand_id, fetched_at,
       try_cast(round(saved.price_amount * 100) AS BIGINT) AS saved_cents,
       try_cast(round(item.price_amount * 100) AS BIGINT) AS new_cents
FROM catalog_flatten AS item
JOIN catalog_pages AS page USING (page_id)
JOIN current_catalog_listings AS saved USING (id)
WHERE item.price_currency = 'EUR' AND isfinite(item.price_amount) AND item.price_amount > 0
  AND saved.price_currency = 'EUR' AND isfinite(saved.price_amount) AND saved.price_amount > 0
  AND new_cents * 10 <= saved_cents * 9
