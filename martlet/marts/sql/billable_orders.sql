-- uses: order_payment_totals
SELECT order_id, customer_id, order_status, order_purchase_ts, payment_total
FROM raw_orders
NATURAL LEFT JOIN order_payment_totals
WHERE order_purchase_ts IS NOT NULL AND order_status IS DISTINCT FROM 'canceled'
