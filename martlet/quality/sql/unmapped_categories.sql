-- uses: fct_order_items
WITH unmapped AS (
    SELECT
        ifnull(product_category, '') AS category,
        count(DISTINCT product_id) AS products,
        count(order_id) AS lines,
        ifnull(sum(item_total), 0)::DECIMAL(28, 2) AS revenue
    FROM raw_products
    LEFT JOIN fct_order_items USING (product_id)
    WHERE category NOT IN (SELECT ifnull(product_category_raw, '') FROM category_map)
    GROUP BY ALL
)
SELECT
    * RENAME (category AS product_category_raw),
    (
        SELECT min(known.product_category_raw)
        FROM category_map AS known
        WHERE lower(trim(known.product_category_raw, ' ')) = lower(trim(category, ' '))
    ) AS suggested_key
FROM unmapped
