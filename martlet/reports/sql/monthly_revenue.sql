-- uses: billable_orders
SELECT row_number() OVER (ORDER BY month)::INT AS position, *
FROM (
    SELECT
        date_trunc('month', order_purchase_ts)::DATE AS month,
        count(*) AS orders,
        ifnull(sum(payment_total), 0)::DECIMAL(28, 2) AS revenue
    FROM billable_orders
    GROUP BY ALL
)
