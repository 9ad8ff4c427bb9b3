-- uses: order_item_totals, order_payment_totals
SELECT
    order_id,
    order_status,
    (ifnull(items_subtotal, 0) + ifnull(freight_total, 0))::DECIMAL(28, 2) AS billed,
    ifnull(payment_total, 0)::DECIMAL(28, 2) AS paid,
    (paid - billed)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN raw_orders.order_id IS NULL THEN 'no_order'
        WHEN item_count IS NULL THEN 'no_items'
        WHEN payment_count IS NULL THEN 'no_payment'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END AS issue
FROM raw_orders
FULL JOIN order_item_totals USING (order_id)
FULL JOIN order_payment_totals USING (order_id)
WHERE issue IS NOT NULL
