-- uses: latest_file_rows
WITH places AS (
    SELECT * FROM search_taxonomy WHERE taxonomy = 'full'
), last_begun AS (
    SELECT brand_id, universe, parent_cat, category, sub_category
    FROM latest_file_rows
    GROUP BY brand_id, universe, parent_cat, category, sub_category
    QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY min(row_id) DESC) = 1
), resume AS (
    SELECT brand_id, min(ord) AS resume_ord
    FROM last_begun AS saved
    LEFT JOIN places
      ON places.universe IS NOT DISTINCT FROM saved.universe
     AND places.parent_cat IS NOT DISTINCT FROM saved.parent_cat
     AND places.category IS NOT DISTINCT FROM saved.category
     AND places.sub_category IS NOT DISTINCT FROM saved.sub_category
    GROUP BY brand_id
)
SELECT brand_id, ord, resume_ord, universe, parent_cat, category, sub_category
FROM resume JOIN places ON resume_ord IS NULL OR ord > resume_ord
