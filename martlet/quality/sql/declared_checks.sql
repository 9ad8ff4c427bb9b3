SELECT table_name, unnest(string_split(column_names, ' ')) AS column_name, check_name, parent_table
FROM (
    VALUES
        ('not_null', 'category_map', 'category_clean category_group', NULL),
        ('not_null', 'dim_customers', 'customer_id customer_unique_id', NULL),
        ('not_null', 'dim_customers_unique', 'customer_unique_id total_orders', NULL),
        ('not_null', 'dim_products', 'product_id product_category category_group', NULL),
        ('not_null', 'dim_sellers', 'seller_id', NULL),
        ('not_null', 'fct_orders', 'order_id customer_id order_status', NULL),
        ('not_null', 'fct_order_items', 'order_item_key order_id price', NULL),
        ('not_null', 'fct_payments', 'payment_key order_id payment_sequential', NULL),
        ('not_null', 'fct_payments', 'payment_type payment_value', NULL),
        ('not_null', 'fct_reviews', 'review_key review_id order_id review_score', NULL),
        ('unique', 'category_map', 'product_category_raw', NULL),
        ('unique', 'dim_customers', 'customer_id', NULL),
        ('unique', 'dim_customers_unique', 'customer_unique_id', NULL),
        ('unique', 'dim_products', 'product_id', NULL),
        ('unique', 'dim_sellers', 'seller_id', NULL),
        ('unique', 'fct_orders', 'order_id', NULL),
        ('unique', 'fct_order_items', 'order_item_key', NULL),
        ('unique', 'fct_payments', 'payment_key', NULL),
        ('unique', 'fct_reviews', 'review_key', NULL),
        ('relationships', 'fct_orders', 'customer_id', 'dim_customers'),
        ('relationships', 'fct_order_items', 'order_id', 'fct_orders'),
        ('relationships', 'fct_order_items', 'product_id', 'dim_products'),
        ('relationships', 'fct_order_items', 'seller_id', 'dim_sellers'),
        ('relationships', 'fct_payments', 'order_id', 'fct_orders'),
        ('relationships', 'fct_reviews', 'order_id', 'fct_orders'),
        ('accepted_values', 'fct_reviews', 'review_score review_sentiment', NULL)
) AS declared (check_name, table_name, column_names, parent_table)
