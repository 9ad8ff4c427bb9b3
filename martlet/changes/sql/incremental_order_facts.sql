-- uses: upsert_orders, order_payment_totals
SELECT
    date_trunc('month', order_purchase_ts)::DATE AS month,
    bool_or(order_id IN (SELECT order_id FROM order_changes)) AS rewritten,
    count(*) FILTER (afterwards) AS orders,
    count(*) FILTER (afterwards AND order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (afterwards AND order_delivered_customer_ts <= order_estimated_delivery_ts)
        AS on_time_orders,
    ifnull(sum(payment_total) FILTER (afterwards), 0)::DECIMAL(28, 2) AS payment_total
FROM (
    SELECT *, false AS afterwards FROM raw_orders
    UNION ALL BY NAME
    SELECT *, true AS afterwards FROM upsert_orders
)
NATURAL LEFT JOIN order_payment_totals
GROUP BY month
