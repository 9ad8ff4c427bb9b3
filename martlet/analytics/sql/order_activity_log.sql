WITH activities (order_id, activity, activity_ts) AS (
    SELECT order_id, 'purchased', order_purchase_ts FROM raw_orders
    UNION ALL SELECT order_id, 'approved', order_approved_ts FROM raw_orders
    UNION ALL SELECT order_id, 'shipped', order_delivered_carrier_ts FROM raw_orders
    UNION ALL SELECT order_id, 'delivered', order_delivered_customer_ts FROM raw_orders
    UNION ALL SELECT order_id, 'review_created', review_creation_ts FROM raw_order_reviews
    UNION ALL SELECT order_id, 'review_answered', review_answer_ts FROM raw_order_reviews
)
SELECT activities.*, epoch(activity_ts - order_purchase_ts) / 3600 AS hours_since_purchase
FROM activities
LEFT JOIN raw_orders USING (order_id)
WHERE activity_ts IS NOT NULL
