SELECT
    payment_installments,
    count(*) AS payments,
    sum(payment_value)::DECIMAL(28, 2) AS payment_total,
    min(order_purchase_ts) AS first_purchase_ts,
    max(order_purchase_ts) AS last_purchase_ts
FROM raw_payments
LEFT JOIN raw_orders USING (order_id)
GROUP BY payment_installments
