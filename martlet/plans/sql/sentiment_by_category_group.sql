-- uses: dim_products, fct_reviews
SELECT category_group, review_sentiment, count(DISTINCT order_id) AS orders
FROM raw_order_items
JOIN dim_products USING (product_id)
JOIN fct_reviews USING (order_id)
WHERE review_sentiment IS NOT NULL
GROUP BY ALL
