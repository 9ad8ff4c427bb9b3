-- uses: delivered_cohort
SELECT order_id, days_to_delivery AS actual_days
FROM raw_orders
LEFT JOIN delivered_cohort USING (order_id)
WHERE order_purchase_ts >= '2023-08-01'
