-- uses: fct_orders
SELECT
    row_number() OVER (ORDER BY count(*) DESC, customer_state)::INT AS position,
    customer_state,
    count(*) AS orders,
    ifnull(sum(payment_total), 0)::DECIMAL(28, 2) AS revenue
FROM fct_orders
JOIN raw_customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
