-- uses: delivered_cohort, lateness_bands
SELECT
    band,
    count(DISTINCT order_id) AS orders,
    count(review_score) AS reviews,
    avg(review_score) AS avg_score,
    avg((review_score <= 2)::INT) AS negative_rate
FROM lateness_bands
LEFT JOIN delivered_cohort ON days_late_vs_estimate > above AND days_late_vs_estimate <= up_to
LEFT JOIN raw_order_reviews USING (order_id)
GROUP BY band
