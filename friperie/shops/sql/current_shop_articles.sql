-- The last landed row of each article.
-- uses: shop_article_export
SELECT * FROM shop_article_export
WHERE article_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY article_id ORDER BY page_id DESC, product_pos DESC, choice_pos DESC) = 1
