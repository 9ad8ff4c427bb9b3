WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT order_purchase_ts::DATE AS day FROM raw_orders)
),
daily AS (
    SELECT day, count(order_id) AS orders
    FROM calendar
    LEFT JOIN raw_orders ON order_purchase_ts::DATE = day
    GROUP BY day
),
history AS (
    SELECT this.day, this.orders, earlier.orders AS earlier_orders
    FROM daily AS this
    JOIN daily AS earlier ON earlier.day < this.day AND earlier.orders > 0
    QUALIFY row_number() OVER (PARTITION BY this.day ORDER BY earlier.day DESC) <= 28
)
SELECT
    day,
    orders,
    median(earlier_orders) AS usual_orders,
    if(orders > usual_orders, 'surge', 'drop') AS change
FROM history
GROUP BY day, orders
HAVING orders NOT BETWEEN usual_orders / 3 AND usual_orders * 3
    AND abs(orders - usual_orders) >= 10
