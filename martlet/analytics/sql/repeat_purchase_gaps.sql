-- uses: purchases
SELECT
    order_id,
    customer_unique_id,
    row_number() OVER history AS order_number,
    lag(order_id) OVER history AS previous_order_id,
    epoch(order_purchase_ts - lag(order_purchase_ts) OVER history) / 86400 AS days_since_previous,
    ifnull(sum(payment_total) OVER history, 0)::DECIMAL(28, 2) AS paid_so_far
FROM purchases
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)
