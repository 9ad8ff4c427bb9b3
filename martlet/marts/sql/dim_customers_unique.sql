-- uses: fct_orders
WITH orders AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY order_purchase_ts DESC NULLS LAST, order_id DESC
        ) = 1 AS is_latest
    FROM fct_orders
    JOIN raw_customers USING (customer_id)
)
SELECT
    customer_unique_id,
    count(*) AS total_orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    min(order_purchase_ts) AS first_order_ts,
    max(order_purchase_ts) AS last_order_ts,
    epoch(last_order_ts - first_order_ts) / 86400 AS days_active,
    sum(item_count)::BIGINT AS lifetime_item_count,
    sum(items_subtotal)::DECIMAL(28, 2) AS lifetime_items_subtotal,
    sum(freight_total)::DECIMAL(28, 2) AS lifetime_freight_total,
    sum(payment_total)::DECIMAL(28, 2) AS lifetime_payment_total,
    max(customer_state) FILTER (is_latest) AS latest_customer_state,
    max(customer_city) FILTER (is_latest) AS latest_customer_city,
    max(customer_zip_code_prefix) FILTER (is_latest) AS latest_customer_zip_code_prefix,
    count(DISTINCT customer_state) AS distinct_states_ordered_from
FROM orders
GROUP BY customer_unique_id
