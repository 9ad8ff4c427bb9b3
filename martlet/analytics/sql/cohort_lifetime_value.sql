-- uses: purchases
WITH cohorts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM purchases GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
calendar AS (
    SELECT *, unnest(generate_series(cohort_month, last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM sizes, (SELECT max(month) AS last_month FROM purchases)
),
paid AS (
    SELECT cohort_month, month, sum(payment_total) AS amount
    FROM purchases
    NATURAL JOIN cohorts
    GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS month_offset,
    cohort_size,
    ifnull(amount, 0)::DECIMAL(28, 2) AS revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month))::DECIMAL(28, 2)
        AS cumulative_revenue,
    cumulative_revenue / cohort_size AS value_per_customer
FROM calendar
NATURAL LEFT JOIN paid
