-- uses: delivered_cohort
SELECT
    count(*) AS delivered_orders,
    avg(delivered_on_time::INT) AS on_time_rate,
    avg(days_to_delivery) AS avg_days_to_delivery,
    median(days_to_delivery) AS median_days_to_delivery,
    avg(hours_to_approval) AS avg_hours_to_approval
FROM delivered_cohort
