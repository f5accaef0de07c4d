SELECT *, EXISTS (
    SELECT 1 FROM search_taxonomy AS place
    WHERE place.universe IS NOT DISTINCT FROM saved.universe
      AND place.parent_cat IS NOT DISTINCT FROM saved.parent_cat
      AND place.category IS NOT DISTINCT FROM saved.category
      AND place.sub_category IS NOT DISTINCT FROM saved.sub_category
) AS known
FROM (
    SELECT brand_id, universe, parent_cat, category, sub_category,
           count(*) AS row_count, min(row_id) AS first_row_id
    FROM search_snapshots
    GROUP BY ALL
) AS saved
