-- uses: billable_orders
SELECT
    date_trunc('month', order_purchase_ts)::DATE AS month,
    ifnull(customer_state, 'Unknown') AS customer_state,
    count(*) AS payments,
    ifnull(sum(payment_value), 0)::DECIMAL(28, 2) AS revenue
FROM raw_payments
JOIN billable_orders USING (order_id)
LEFT JOIN raw_customers USING (customer_id)
GROUP BY 1, 2
