-- uses: dim_customers_unique, dim_products, fct_orders, fct_order_items, fct_payments, fct_reviews
WITH measured (mart, row_count, distinct_keys, total) AS (
    SELECT 'dim_customers', count(*), count(DISTINCT #1), 0 FROM raw_customers
    UNION ALL
    SELECT 'dim_customers_unique', count(*), count(DISTINCT #1), sum(lifetime_payment_total)
    FROM dim_customers_unique
    UNION ALL
    SELECT 'dim_products', count(*), count(DISTINCT #1), sum(product_weight_g)::BIGINT
    FROM dim_products
    UNION ALL
    SELECT 'dim_sellers', count(*), count(DISTINCT #1), 0 FROM raw_sellers
    UNION ALL
    SELECT 'fct_orders', count(*), count(DISTINCT #1), sum(items_subtotal) FROM fct_orders
    UNION ALL
    SELECT 'fct_order_items', count(*), count(DISTINCT #1), sum(item_total) FROM fct_order_items
    UNION ALL
    SELECT 'fct_payments', count(*), count(DISTINCT #1), sum(payment_value) FROM fct_payments
    UNION ALL
    SELECT 'fct_reviews', count(*), count(DISTINCT #1), sum(review_score)::BIGINT FROM fct_reviews
)
SELECT mart, row_count, distinct_keys, ifnull(total, 0)::DECIMAL(28, 2) AS control_total
FROM measured
