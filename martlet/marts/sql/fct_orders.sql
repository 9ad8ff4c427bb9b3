-- uses: timed_orders, order_item_totals, order_payment_totals, order_review_summary
SELECT * REPLACE (
    ifnull(item_count, 0) AS item_count,
    ifnull(distinct_product_count, 0) AS distinct_product_count,
    ifnull(distinct_seller_count, 0) AS distinct_seller_count,
    ifnull(payment_count, 0) AS payment_count,
    ifnull(review_count, 0) AS review_count
)
FROM timed_orders
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN order_review_summary USING (order_id)
