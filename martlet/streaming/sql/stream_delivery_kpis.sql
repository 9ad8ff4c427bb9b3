-- uses: latest_changes
SELECT
    order_delivered_customer_ts::DATE AS delivery_date,
    count(*) AS delivered_orders,
    count(*) FILTER (order_delivered_customer_ts <= order_estimated_delivery_ts) AS on_time_orders,
    avg(epoch(order_delivered_customer_ts - order_purchase_ts) / 86400) AS avg_days_to_delivery
FROM latest_changes
WHERE change_type <> 'delete'
    AND order_status = 'delivered'
    AND order_purchase_ts IS NOT NULL
    AND order_delivered_customer_ts IS NOT NULL
GROUP BY ALL
