-- uses: state_orders
SELECT customer_state, orders, 100 * orders / (SELECT sum(orders) FROM state_orders) AS share_pct
FROM state_orders
WHERE position = 1
