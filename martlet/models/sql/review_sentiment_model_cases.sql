-- uses: fct_reviews
SELECT review_id, order_id, review_comment_title, review_sentiment AS actual_sentiment
FROM fct_reviews
WHERE has_comment_title AND review_creation_ts >= '2023-08-01'
