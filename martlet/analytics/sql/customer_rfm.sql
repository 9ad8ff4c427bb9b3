-- uses: purchases
WITH persons AS (
    SELECT
        customer_unique_id,
        (max(max(order_purchase_ts::DATE)) OVER () - max(order_purchase_ts::DATE))::INT
            AS recency_days,
        count(*) AS frequency,
        ifnull(sum(payment_total), 0)::DECIMAL(28, 2) AS monetary
    FROM purchases
    GROUP BY customer_unique_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM persons
