-- uses: catalog_item_numbers
SELECT brand_id, field,
       count(*) FILTER (written IS NULL) AS missing_count,
       count(number) AS converted_count,
       count(*) FILTER (written IS NOT NULL AND number IS NULL) AS rejected_count,
       min(number) AS min_value,
       max(number) AS max_value
FROM catalog_item_numbers
GROUP BY ALL
