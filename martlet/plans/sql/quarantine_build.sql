WITH categories AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            category_clean IS NOT NULL AND category_group IS NOT NULL AS valid,
            valid AS sound
        FROM (SELECT *, count(*) AS n FROM category_map GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY coalesce(product_category_raw, ''))
),
products AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            product_id IS NOT NULL AS valid,
            valid AS sound
        FROM (SELECT *, count(*) AS n FROM raw_products GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY product_id)
),
sellers AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            seller_id IS NOT NULL AS valid,
            valid AS sound
        FROM (SELECT *, count(*) AS n FROM raw_sellers GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY seller_id)
),
customers AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AS valid,
            valid AS sound
        FROM (SELECT *, count(*) AS n FROM raw_customers GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY customer_id)
),
orders AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL AS valid,
            valid AND customer_id IN (SELECT customer_id FROM customers WHERE kept) AS sound
        FROM (SELECT *, count(*) AS n FROM raw_orders GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY order_id)
),
lines AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            order_id IS NOT NULL AND order_item_id IS NOT NULL AND price IS NOT NULL AS valid,
            valid AND order_id IN (SELECT order_id FROM orders WHERE kept)
                AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE kept))
                AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM sellers WHERE kept)) AS sound
        FROM (SELECT *, count(*) AS n FROM raw_order_items GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY order_id || '-' || order_item_id)
),
payments AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            order_id IS NOT NULL AND payment_sequential IS NOT NULL
                AND payment_type IS NOT NULL AND payment_value IS NOT NULL AS valid,
            valid AND order_id IN (SELECT order_id FROM orders WHERE kept) AS sound
        FROM (SELECT *, count(*) AS n FROM raw_payments GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY order_id || '-' || payment_sequential)
),
reviews AS (
    SELECT *, sound AND count(*) FILTER (sound) OVER same_key = 1 AS kept
    FROM (
        SELECT
            *,
            order_id IS NOT NULL AND review_score IS NOT NULL
                AND review_score BETWEEN 1 AND 5 AS valid,
            valid AND order_id IN (SELECT order_id FROM orders WHERE kept) AS sound
        FROM (SELECT *, count(*) AS n FROM raw_order_reviews GROUP BY ALL)
    )
    WINDOW same_key AS (PARTITION BY review_id || '-' || order_id)
),
judged AS (
    SELECT 'category_map' AS table_name, n, valid, sound, kept FROM categories
    UNION ALL SELECT 'raw_products', n, valid, sound, kept FROM products
    UNION ALL SELECT 'raw_sellers', n, valid, sound, kept FROM sellers
    UNION ALL SELECT 'raw_customers', n, valid, sound, kept FROM customers
    UNION ALL SELECT 'raw_orders', n, valid, sound, kept FROM orders
    UNION ALL SELECT 'raw_order_items', n, valid, sound, kept FROM lines
    UNION ALL SELECT 'raw_payments', n, valid, sound, kept FROM payments
    UNION ALL SELECT 'raw_order_reviews', n, valid, sound, kept FROM reviews
),
sources AS (
    SELECT unnest([
        'category_map', 'raw_products', 'raw_sellers', 'raw_customers',
        'raw_orders', 'raw_order_items', 'raw_payments', 'raw_order_reviews'
    ]) AS table_name
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT valid), 0)::BIGINT AS invalid,
    coalesce(sum(n) FILTER (valid AND NOT sound), 0)::BIGINT AS orphaned,
    coalesce(sum(n - 1) FILTER (sound), 0)::BIGINT AS copies,
    count(*) FILTER (sound AND NOT kept) AS conflicting,
    count(*) FILTER (kept) AS kept
FROM sources
LEFT JOIN judged USING (table_name)
GROUP BY table_name
