SELECT
    order_id || '-' || payment_sequential AS payment_key,
    order_id, payment_sequential, customer_id, order_status, order_purchase_ts, payment_type,
    payment_installments, payment_value,
    coalesce(payment_installments > 1, false) AS is_installment_plan
FROM raw_payments
LEFT JOIN raw_orders USING (order_id)
