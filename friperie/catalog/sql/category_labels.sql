-- uses: first_categories
SELECT row_id, id, category_id, category_name, ord IS NOT NULL AS known
FROM catalog_listings LEFT JOIN first_categories USING (category_id)
