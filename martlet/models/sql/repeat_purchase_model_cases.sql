-- uses: purchases
SELECT
    customer_unique_id,
    count(*) FILTER (order_purchase_ts < '2023-10-01') AS prior_orders,
    bool_or(order_purchase_ts >= '2023-10-01' AND order_purchase_ts < '2023-12-30') AS bought_again
FROM purchases
GROUP BY customer_unique_id
HAVING prior_orders > 0
