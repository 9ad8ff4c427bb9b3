WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    pair_orders / orders_a AS confidence,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / orders_a / orders_b AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 2
