-- uses: current_search_listings
SELECT ord, id, taxonomy, brand_id, price_cents
FROM current_search_listings AS listing
JOIN search_taxonomy AS place
  ON (place.universe IS NULL OR place.universe = listing.universe)
 AND (place.parent_cat IS NULL OR place.parent_cat = listing.parent_cat)
 AND (place.category IS NULL OR place.category = listing.category)
 AND (place.sub_category IS NULL OR place.sub_category = listing.sub_category)
