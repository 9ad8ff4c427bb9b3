-- uses: billable_orders
WITH counted AS (
    SELECT
        order_purchase_ts::DATE AS bought,
        order_delivered_customer_ts::DATE AS delivered,
        order_estimated_delivery_ts::DATE AS promised
    FROM raw_orders
    SEMI JOIN billable_orders USING (order_id)
    WHERE order_status IS DISTINCT FROM 'delivered' OR delivered IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day
    FROM counted
)
SELECT day, count(bought) AS open_orders, count(*) FILTER (promised <= day) AS overdue_orders
FROM calendar
LEFT JOIN counted ON bought <= day AND day < ifnull(delivered, 'infinity')
GROUP BY day
