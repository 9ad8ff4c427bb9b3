-- uses: parsed_records
WITH stored (source_name, key) AS (
    SELECT 'orders', [order_id] FROM raw_orders
    UNION ALL SELECT 'customers', [customer_id] FROM raw_customers
    UNION ALL SELECT 'order_items', [order_id, order_item_id::VARCHAR] FROM raw_order_items
    UNION ALL SELECT 'payments', [order_id, payment_sequential::VARCHAR] FROM raw_payments
    UNION ALL SELECT 'order_reviews', [review_id, order_id] FROM raw_order_reviews
    UNION ALL SELECT 'products', [product_id] FROM raw_products
    UNION ALL SELECT 'sellers', [seller_id] FROM raw_sellers
),
offered AS MATERIALIZED (
    SELECT
        source_name,
        CASE
            WHEN source_name = 'order_reviews' THEN fields[1:2]
            WHEN kinds[2] = 'i' THEN [fields[1], TRY_CAST(fields[2] AS INT)::VARCHAR]
            ELSE fields[1:1]
        END AS key,
        verdict = 'loaded' AND list_count(key) = len(key) AS accepted
    FROM parsed_records
    WHERE verdict <> 'header'
),
winners AS (SELECT DISTINCT source_name, key FROM offered WHERE accepted),
fates (source_name, fate) AS (
    SELECT source_name, if(accepted, 'accepted', 'rejected') FROM offered
    UNION ALL SELECT source_name, 'inserted' FROM winners NATURAL ANTI JOIN stored
    UNION ALL SELECT source_name, 'replaced' FROM winners NATURAL SEMI JOIN stored
    UNION ALL SELECT source_name, 'kept' FROM stored NATURAL ANTI JOIN winners
)
SELECT
    source_name,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'accepted') - count(*) FILTER (fate IN ('inserted', 'replaced'))
        AS superseded,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'replaced') AS replaced,
    count(*) FILTER (fate IN ('inserted', 'replaced', 'kept')) AS rows_after
FROM unnest(
    ['orders', 'customers', 'order_items', 'payments', 'order_reviews', 'products', 'sellers']
) AS merged (source_name)
NATURAL LEFT JOIN fates
GROUP BY source_name
