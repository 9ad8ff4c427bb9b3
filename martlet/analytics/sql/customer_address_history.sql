WITH moves AS (
    SELECT *
    FROM raw_orders
    JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
        AND order_purchase_ts IS NOT NULL
        AND customer_zip_code_prefix IS NOT NULL
        AND customer_state IS NOT NULL
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)
    QUALIFY customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER history
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER history
)
SELECT
    customer_unique_id,
    (row_number() OVER history)::INT AS version,
    customer_zip_code_prefix,
    customer_state,
    order_purchase_ts AS valid_from,
    lead(order_purchase_ts) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)
