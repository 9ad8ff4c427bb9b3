SELECT
    order_id || '-' || order_item_id AS order_item_key,
    order_id, order_item_id, customer_id, product_id, seller_id, order_status, order_purchase_ts,
    shipping_limit_ts, price, freight_value,
    (price::DECIMAL(28, 2) + freight_value)::DECIMAL(28, 2) AS item_total
FROM raw_order_items
LEFT JOIN raw_orders USING (order_id)
