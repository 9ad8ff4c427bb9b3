-- uses: dim_customers_unique, dim_products, fct_orders, fct_order_items, fct_payments, fct_reviews
-- Every cell of the checked columns as text, with two ways to point to its row.
WITH all_rows (table_name, row_key, row_ref, column_names, cells) AS (
    SELECT 'dim_customers', customer_id, customer_id,
        ['customer_id', 'customer_unique_id'],
        [customer_id, customer_unique_id]
    FROM raw_customers
    UNION ALL
    SELECT 'dim_customers_unique', customer_unique_id, customer_unique_id,
        ['customer_unique_id', 'total_orders'],
        [customer_unique_id, total_orders::VARCHAR]
    FROM dim_customers_unique
    UNION ALL
    SELECT 'dim_products', product_id, product_id,
        ['product_id', 'product_category', 'category_group'],
        [product_id, product_category, category_group]
    FROM dim_products
    UNION ALL
    SELECT 'dim_sellers', seller_id, seller_id, ['seller_id'], [seller_id]
    FROM raw_sellers
    UNION ALL
    SELECT 'fct_orders', order_id, order_id,
        ['order_id', 'customer_id', 'order_status'],
        [order_id, customer_id, order_status]
    FROM fct_orders
    UNION ALL
    SELECT 'fct_order_items', order_item_key, order_id,
        ['order_item_key', 'order_id', 'product_id', 'seller_id', 'price'],
        [order_item_key, order_id, product_id, seller_id, price::VARCHAR]
    FROM fct_order_items
    UNION ALL
    SELECT 'fct_payments', payment_key, order_id,
        ['payment_key', 'order_id', 'payment_sequential', 'payment_type', 'payment_value'],
        [payment_key, order_id, payment_sequential::VARCHAR, payment_type, payment_value::VARCHAR]
    FROM fct_payments
    UNION ALL
    SELECT 'fct_reviews', review_key, order_id,
        ['review_key', 'review_id', 'order_id', 'review_score'],
        [review_key, review_id, order_id, review_score::VARCHAR]
    FROM fct_reviews
    UNION ALL
    SELECT 'category_map', product_category_raw, product_category_raw,
        ['product_category_raw', 'category_clean', 'category_group'],
        [product_category_raw, category_clean, category_group]
    FROM category_map
)
SELECT table_name, unnest(column_names) AS column_name, row_key, row_ref, unnest(cells) AS value
FROM all_rows
