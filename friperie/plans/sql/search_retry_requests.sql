-- uses: search_pending_pages
SELECT pending.* EXCLUDE (reason, attempts), json_merge_patch('{}', json_object(
    'pagination', json_object('offset', 60 * page_no, 'limit', 60),
    'fields', ['colors', 'condition', 'country', 'createdAt', 'description', 'directShipping',
               'discount', 'editorPicks', 'likes', 'link', 'model', 'name', 'pictures', 'price',
               'seller', 'size', 'sold', 'stock'],
    'facets', json_object('fields', ['brand']),
    'sortBy', CASE WHEN universe_id IS NULL THEN 'relevance' ELSE 'recency' END,
    'filters', json_object(
        'brand.id', [brand_id::VARCHAR],
        'catalogLinksWithoutLanguage', CASE WHEN catalog_link IS NOT NULL THEN [catalog_link] END,
        'universe.id', CASE WHEN universe_id IS NOT NULL THEN [universe_id::VARCHAR] END,
        'categoryLvl0.id', CASE WHEN parent_cat_id IS NOT NULL THEN [parent_cat_id::VARCHAR] END,
        'categoryLvl1.id', string_split(category_id, '.')[:1],
        'categoryLvl2.id', CASE WHEN sub_category_id IS NOT NULL THEN [sub_category_id::VARCHAR] END
    )
))::VARCHAR AS body
FROM search_pending_pages AS pending LEFT JOIN brands USING (brand_id)
