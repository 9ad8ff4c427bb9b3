SELECT
    date_trunc('month', bought)::DATE AS month,
    count(*) AS orders,
    count(approval) AS approved,
    count(handover) AS shipped,
    count(delivery) AS delivered,
    count(*) FILTER (status = 'canceled') AS canceled,
    median(epoch(approval - bought) / 3600) AS median_hours_to_approval,
    median(epoch(handover - approval) / 86400) AS median_days_to_carrier,
    median(epoch(delivery - handover) / 86400) AS median_days_in_transit
FROM raw_orders AS times (order_id, customer_id, status, bought, approval, handover, delivery)
WHERE bought IS NOT NULL
GROUP BY ALL
