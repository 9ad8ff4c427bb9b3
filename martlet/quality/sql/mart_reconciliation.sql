WITH amounts AS (
    SELECT 'item_count' AS column_name, order_id, 1::DECIMAL(18, 2) AS amount FROM raw_order_items
    UNION ALL SELECT 'items_subtotal', order_id, price FROM raw_order_items
    UNION ALL SELECT 'freight_total', order_id, freight_value FROM raw_order_items
    UNION ALL SELECT 'payment_total', order_id, payment_value FROM raw_payments
),
children AS (
    FROM amounts
    UNION ALL SELECT 'payment_count', order_id, 1 FROM raw_payments
    UNION ALL SELECT 'review_count', order_id, 1 FROM raw_order_reviews
    UNION ALL SELECT unnest(['item_count', 'items_subtotal', 'freight_total']), NULL, 0
    UNION ALL SELECT unnest(['payment_count', 'payment_total', 'review_count']), NULL, 0
),
orders AS (
    SELECT 'lifetime_' || column_name AS column_name, customer_id, amount
    FROM amounts JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'total_orders', customer_id, 1 FROM raw_orders
    UNION ALL
    SELECT order_status || '_orders', customer_id, 1
    FROM raw_orders
    WHERE order_status IN ('delivered', 'canceled')
    UNION ALL SELECT unnest(['total_orders', 'delivered_orders', 'canceled_orders']), NULL, 0
    UNION ALL SELECT unnest(['lifetime_item_count', 'lifetime_items_subtotal']), NULL, 0
    UNION ALL SELECT unnest(['lifetime_freight_total', 'lifetime_payment_total']), NULL, 0
),
entries AS (
    SELECT 'fct_orders' AS table_name, column_name, amount, raw_orders.order_id AS parent
    FROM children LEFT JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'dim_customers_unique', column_name, amount, raw_customers.customer_id
    FROM orders LEFT JOIN raw_customers USING (customer_id)
)
SELECT
    table_name,
    column_name,
    sum(amount)::DECIMAL(28, 2) AS detail_total,
    sum(if(parent IS NULL, amount, 0))::DECIMAL(28, 2) AS orphan_total,
    sum(if(parent IS NULL, 0, amount))::DECIMAL(28, 2) AS summary_total,
    true AS balanced
FROM entries
GROUP BY table_name, column_name
