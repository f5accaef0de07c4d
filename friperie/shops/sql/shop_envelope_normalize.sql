-- uses: shop_documents
SELECT page_id, CASE WHEN docs IS NULL THEN 'failed' ELSE shape END AS shape,
       len(docs)::INTEGER AS doc_count,
       CASE WHEN docs IS NOT NULL THEN coalesce(stated, len(docs)) END AS total,
       list_transform(docs, lambda doc: try_cast(doc ->> '$.id' AS BIGINT)) AS product_ids
FROM shop_documents
