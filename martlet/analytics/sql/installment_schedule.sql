-- uses: billable_orders
WITH plans AS (
    SELECT
        date_trunc('month', order_purchase_ts) AS month,
        if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS parts,
        (payment_value::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM raw_payments
    JOIN billable_orders USING (order_id)
    WHERE payment_value IS NOT NULL
)
SELECT
    (month + to_months(delay::INT))::DATE AS due_month,
    count(*) AS installments,
    (sum(cents // parts + if(delay = 0, cents % parts, 0))::DECIMAL(30) * 0.01)::DECIMAL(28, 2)
        AS amount_due,
    (sum(if(delay = 0, 0, cents // parts))::DECIMAL(30) * 0.01)::DECIMAL(28, 2) AS carried_amount
FROM plans, unnest(range(parts)) AS part (delay)
GROUP BY ALL
