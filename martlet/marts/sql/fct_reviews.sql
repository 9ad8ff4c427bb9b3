SELECT
    review_id || '-' || order_id AS review_key,
    review_id, order_id, customer_id, order_status, review_score,
    CASE
        WHEN review_score >= 4 THEN 'positive'
        WHEN review_score = 3 THEN 'neutral'
        WHEN review_score <= 2 THEN 'negative'
    END AS review_sentiment,
    review_comment_title,
    coalesce(review_comment_title <> '', false) AS has_comment_title,
    review_creation_ts, review_answer_ts,
    epoch(review_answer_ts - review_creation_ts) / 3600 AS hours_to_response,
    epoch(review_creation_ts - order_delivered_customer_ts) / 86400 AS days_after_delivery
FROM raw_order_reviews
LEFT JOIN raw_orders USING (order_id)
