-- uses: billable_orders
SELECT
    month,
    method AS payment_type,
    count(*) AS payments,
    count(DISTINCT order_id) AS orders,
    ifnull(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_total,
    payment_total / nullif(sum(payment_total) OVER (PARTITION BY month), 0) AS value_share,
    count(*) FILTER (payment_installments > 1) / count(*) AS installment_rate,
    avg(payment_installments) AS avg_installments
FROM (SELECT *, ifnull(payment_type, 'Unknown') AS method FROM raw_payments)
NATURAL JOIN (
    SELECT order_id, date_trunc('month', order_purchase_ts)::DATE AS month FROM billable_orders
)
GROUP BY month, method
