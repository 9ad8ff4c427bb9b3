-- uses: state_on_time
SELECT
    row_number() OVER (ORDER BY avg_days DESC, customer_state)::INT AS position,
    customer_state, orders, avg_days
FROM state_on_time
