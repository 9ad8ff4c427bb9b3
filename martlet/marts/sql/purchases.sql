-- uses: billable_orders
SELECT *, date_trunc('month', order_purchase_ts)::DATE AS month
FROM billable_orders
JOIN raw_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
