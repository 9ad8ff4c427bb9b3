-- uses: delivered_cohort
SELECT
    row_number() OVER (ORDER BY avg(delivered_on_time::INT), seller_id)::INT AS position,
    seller_id,
    count(DISTINCT order_id) AS orders,
    round_even(1000 * count(*) FILTER (delivered_on_time) / count(*), 0) / 10 AS on_time_pct,
    round_even(10 * avg(days_to_delivery), 0) / 10 AS avg_days
FROM raw_order_items
JOIN delivered_cohort USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
HAVING orders >= 50
QUALIFY position <= 15
