-- uses: purchases
WITH buyers AS (SELECT DISTINCT customer_unique_id, month FROM purchases),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM buyers
),
firsts AS (SELECT customer_unique_id, min(month) AS first_month FROM buyers GROUP BY ALL),
expected AS (SELECT customer_unique_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM buyers),
standings AS (
    FROM (SELECT *, true AS active FROM buyers)
    FULL JOIN (SELECT *, true AS was_active FROM expected) USING (customer_unique_id, month)
    JOIN firsts USING (customer_unique_id)
)
SELECT
    month,
    count(active) AS active_customers,
    count(*) FILTER (month = first_month) AS new_customers,
    count(*) FILTER (active AND was_active) AS retained_customers,
    count(*) FILTER (month > first_month AND was_active IS NULL) AS returning_customers,
    count(*) FILTER (was_active AND active IS NULL) AS lapsed_customers
FROM calendar
LEFT JOIN standings USING (month)
GROUP BY month
