-- uses: timed_orders, fct_reviews
SELECT order_id, review_id, review_score, days_late_vs_estimate AS days_late, days_after_delivery
FROM fct_reviews
JOIN timed_orders USING (order_id, order_status)
WHERE order_status = 'delivered'
    AND days_late > 0
    AND review_score <= 2
    AND days_after_delivery BETWEEN -30 AND 30
