-- uses: delivered_cohort
SELECT
    count(*) FILTER (days_late_vs_estimate > 0) AS late_orders,
    100 * late_orders / nullif(count(*), 0) AS late_pct,
    avg(days_late_vs_estimate) FILTER (days_late_vs_estimate > 0) AS avg_days_late
FROM delivered_cohort
