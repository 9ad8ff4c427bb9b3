-- uses: delivered_cohort
SELECT
    count(*) FILTER (days_to_delivery > 60) AS tail_orders,
    100 * tail_orders / nullif(count(*), 0) AS tail_pct
FROM delivered_cohort
