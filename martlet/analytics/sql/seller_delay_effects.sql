-- uses: delivered_cohort
WITH RECURSIVE observations AS (
    SELECT seller_id, customer_state, days_to_delivery AS days, days - avg(days) OVER () AS excess
    FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items)
    JOIN delivered_cohort USING (order_id)
    WHERE seller_id IS NOT NULL AND customer_state IS NOT NULL
),
fitted AS (
    SELECT *, 0 AS step, 0::DOUBLE AS of_seller, 0::DOUBLE AS of_state FROM observations
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        sum(excess - of_seller) OVER state / (count(*) OVER state + 10) AS of_state
    )
    FROM (
        SELECT * REPLACE (
            sum(excess - of_state) OVER seller / (count(*) OVER seller + 10) AS of_seller
        )
        FROM fitted
        WHERE step < 10
        WINDOW seller AS (PARTITION BY seller_id)
    )
    WINDOW state AS (PARTITION BY customer_state)
)
SELECT seller_id, count(*) AS orders, avg(days) AS avg_days, any_value(of_seller) AS delay_effect
FROM fitted
WHERE step = 10
GROUP BY ALL
