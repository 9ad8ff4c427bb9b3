SELECT
    order_id,
    count(*) AS payment_count,
    sum(payment_value)::DECIMAL(28, 2) AS payment_total,
    max(payment_installments) AS max_installments
FROM raw_payments
GROUP BY order_id
