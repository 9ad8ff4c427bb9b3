-- uses: purchases, timed_orders, lateness_bands
WITH first_orders AS (
    SELECT customer_unique_id, first(order_id ORDER BY order_purchase_ts, order_id) AS order_id
    FROM purchases
    GROUP BY ALL
),
followed AS (
    SELECT
        customer_unique_id,
        days_late_vs_estimate,
        greatest(order_purchase_ts, order_delivered_customer_ts)::DATE AS delivery_day
    FROM first_orders
    JOIN timed_orders USING (order_id)
    WHERE order_status = 'delivered'
        AND delivery_day + 180 <= (SELECT max(order_purchase_ts)::DATE FROM purchases)
)
SELECT
    band,
    bucket,
    count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT customer_unique_id)
        FILTER (order_purchase_ts::DATE - delivery_day BETWEEN 1 AND 180) AS repeat_customers,
    repeat_customers / nullif(customers, 0) AS repeat_rate
FROM lateness_bands
LEFT JOIN followed ON days_late_vs_estimate > above AND days_late_vs_estimate <= up_to
LEFT JOIN purchases USING (customer_unique_id)
GROUP BY band, bucket
