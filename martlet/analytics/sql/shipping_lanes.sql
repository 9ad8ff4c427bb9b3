-- uses: delivered_cohort
SELECT
    seller_state,
    customer_state,
    count(*) AS orders,
    ifnull(sum(freight), 0)::DECIMAL(28, 2) AS freight_total,
    avg(delivered_on_time::INT) AS on_time_rate,
    quantile_cont(days_to_delivery, 0.5) AS median_days,
    quantile_cont(days_to_delivery, 0.9) AS p90_days
FROM (
    SELECT order_id, seller_state, sum(freight_value) AS freight
    FROM raw_order_items
    JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
JOIN delivered_cohort USING (order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
