-- uses: delivered_cohort
SELECT if(days_to_delivery = 60, 59, floor(days_to_delivery))::INT AS bin_start, count(*) AS orders
FROM delivered_cohort
WHERE days_to_delivery <= 60
GROUP BY ALL
