-- uses: current_catalog_listings
SELECT id, concat(
    'page=1&per_page=96&time=', floor(epoch(collected_at))::BIGINT,
    '&search_text=', replace(url_encode(title), '%20', '+'),
    '&catalog_ids=', category_id,
    '&order=relevance&catalog_from=0&size_ids=&brand_ids=', brand_id,
    '&status_ids=&color_ids=&material_ids=&currency=EUR&disable_search_saving=false'
) AS query_string
FROM current_catalog_listings
