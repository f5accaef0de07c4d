-- Every product on a page of a brand with a shop.
-- uses: shop_documents
SELECT page_id, run_id, brand_id, shop_domain,
       (generate_subscripts(docs, 1) - 1)::INTEGER AS product_pos, unnest(docs) AS product
FROM shop_documents JOIN brands ON brands.brand_name = lower(shop_documents.brand_name)
WHERE shop_domain IS NOT NULL
