-- uses: billable_orders
WITH counted AS (
    SELECT order_id, customer_state, order_purchase_ts::DATE AS day, payment_total
    FROM billable_orders
    JOIN raw_customers USING (customer_id)
    WHERE customer_state IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted
)
SELECT
    customer_state,
    day,
    count(order_id) AS orders,
    ifnull(sum(payment_total), 0)::DECIMAL(28, 2) AS revenue,
    (sum(revenue) OVER (in_state RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
    (sum(revenue) OVER (in_state RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(28, 2) AS revenue_28d
FROM (FROM (SELECT DISTINCT customer_state FROM counted), calendar)
NATURAL LEFT JOIN counted
GROUP BY customer_state, day
WINDOW in_state AS (PARTITION BY customer_state ORDER BY day)
