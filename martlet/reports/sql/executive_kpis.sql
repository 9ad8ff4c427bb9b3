-- uses: fct_orders
SELECT
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    ifnull(sum(payment_total), 0)::DECIMAL(28, 2) AS total_revenue,
    avg(payment_total) AS avg_order_value,
    avg(delivered_on_time::INT) AS on_time_rate,
    avg(days_to_delivery) AS avg_days_to_delivery,
    avg(avg_review_score) AS avg_review_score
FROM fct_orders
WHERE order_status = 'delivered'
