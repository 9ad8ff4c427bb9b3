-- uses: purchases
WITH cohorts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM purchases GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS month_offset,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM purchases
NATURAL JOIN cohorts
NATURAL JOIN sizes
GROUP BY cohort_month, month_offset, cohort_size
