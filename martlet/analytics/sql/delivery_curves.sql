WITH parcels AS (
    SELECT
        customer_state,
        order_delivered_customer_ts::DATE AS arrival,
        ifnull(
            arrival,
            (SELECT max(greatest(order_purchase_ts, order_delivered_customer_ts)) FROM raw_orders)
        )::DATE - order_purchase_ts::DATE AS age
    FROM raw_orders
    JOIN raw_customers USING (customer_id)
    WHERE if(
        arrival IS NULL,
        order_status IN ('created', 'processing', 'shipped'),
        order_status = 'delivered'
    )
),
steps AS (
    SELECT customer_state, age::INT AS days, count(*) AS delivered
    FROM parcels
    WHERE arrival IS NOT NULL AND age >= 0
    GROUP BY ALL
)
SELECT
    customer_state,
    days,
    count(*) AS waiting,
    delivered,
    1 - product(1 - delivered / count(*)) OVER (PARTITION BY customer_state ORDER BY days)
        AS delivered_share
FROM steps
JOIN parcels USING (customer_state)
WHERE age >= days
GROUP BY customer_state, days, delivered
