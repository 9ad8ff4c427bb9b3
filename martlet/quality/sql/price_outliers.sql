SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    price,
    usual_price,
    price::DOUBLE / usual_price AS price_ratio
FROM raw_order_items
JOIN (
    SELECT product_id, median(price::DOUBLE) AS usual_price
    FROM raw_order_items
    GROUP BY product_id
    HAVING count(price) >= 5 AND usual_price > 0
) USING (product_id)
WHERE price_ratio NOT BETWEEN 0.5 AND 2
