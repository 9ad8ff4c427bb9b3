SELECT
    *,
    epoch(order_approved_ts - order_purchase_ts) / 3600 AS hours_to_approval,
    epoch(order_delivered_customer_ts - order_purchase_ts) / 86400 AS days_to_delivery,
    epoch(order_delivered_customer_ts - order_estimated_delivery_ts) / 86400
        AS days_late_vs_estimate,
    if(order_delivered_customer_ts IS NULL, NULL, (days_late_vs_estimate <= 0) IS TRUE)
        AS delivered_on_time
FROM raw_orders
