SELECT
    order_id,
    count(*) AS item_count,
    count(DISTINCT product_id) AS distinct_product_count,
    count(DISTINCT seller_id) AS distinct_seller_count,
    sum(price)::DECIMAL(28, 2) AS items_subtotal,
    sum(freight_value)::DECIMAL(28, 2) AS freight_total
FROM raw_order_items
GROUP BY order_id
