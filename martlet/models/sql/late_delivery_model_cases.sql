-- uses: delivered_cohort
SELECT order_id, NOT delivered_on_time AS was_late
FROM raw_orders
LEFT JOIN delivered_cohort USING (order_id)
WHERE order_purchase_ts >= '2023-08-01' AND order_estimated_delivery_ts IS NOT NULL
