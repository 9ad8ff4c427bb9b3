SELECT
    order_id,
    avg(review_score) AS avg_review_score,
    max(review_score) AS latest_review_score,
    count(*) AS review_count
FROM raw_order_reviews
GROUP BY order_id
