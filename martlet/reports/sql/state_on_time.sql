-- uses: delivered_cohort
SELECT row_number() OVER (ORDER BY on_time_pct, customer_state)::INT AS position, *
FROM (
    SELECT
        customer_state,
        count(*) AS orders,
        avg(delivered_on_time::INT) AS on_time_rate,
        round_even(1000 * count(*) FILTER (delivered_on_time) / count(*), 0) / 10 AS on_time_pct,
        avg(days_to_delivery) AS avg_days
    FROM delivered_cohort
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
    ORDER BY orders DESC, customer_state
    LIMIT 15
)
