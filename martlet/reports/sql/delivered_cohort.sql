-- uses: timed_orders
SELECT
    order_id, customer_state, hours_to_approval, days_to_delivery, days_late_vs_estimate,
    delivered_on_time
FROM timed_orders
LEFT JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND days_to_delivery IS NOT NULL
