SELECT row_id, brand_id, category_id, collected_at, id, nullif(title, '') AS title, price_amount,
       nullif(price_currency, '') AS price_currency, is_visible, view_count,
       nullif(size_title, '') AS size_title, nullif(status, '') AS status,
       nullif(user_login, '') AS user_login
FROM catalog_listings
