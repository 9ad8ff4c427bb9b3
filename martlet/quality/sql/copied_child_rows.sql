WITH copies (table_name, order_id, amount) AS (
    SELECT 'raw_order_items', order_id, price::DECIMAL(28, 2) + freight_value
    FROM (FROM raw_order_items EXCEPT ALL SELECT DISTINCT * FROM raw_order_items)
    UNION ALL
    SELECT 'raw_payments', order_id, payment_value
    FROM (FROM raw_payments EXCEPT ALL SELECT DISTINCT * FROM raw_payments)
)
SELECT
    table_name,
    order_id,
    count(*) AS extra_rows,
    ifnull(sum(amount), 0)::DECIMAL(28, 2) AS extra_amount
FROM copies
GROUP BY ALL
