-- uses: delivered_cohort, lateness_bands
SELECT
    band AS position,
    bucket,
    count(order_id) AS orders,
    100 * orders / nullif(sum(orders) OVER (), 0) AS share_pct
FROM lateness_bands
LEFT JOIN delivered_cohort ON days_late_vs_estimate > above AND days_late_vs_estimate <= up_to
GROUP BY band, bucket
