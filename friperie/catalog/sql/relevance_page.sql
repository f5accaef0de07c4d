-- uses: current_catalog_listings
SELECT row_number() OVER (
           ORDER BY nullif(search_score, 'NaN'::DOUBLE) DESC NULLS LAST, id DESC) AS sort_rank,
       id, brand_id, title, search_score
FROM current_catalog_listings
QUALIFY sort_rank BETWEEN 97 AND 192
