-- uses: fct_order_items, dim_products
SELECT
    product_category,
    row_number() OVER (category ORDER BY revenue DESC, product_id)::INT AS position,
    product_id,
    units,
    revenue,
    revenue / nullif(sum(revenue) OVER category, 0) AS category_share
FROM (
    SELECT
        product_category,
        product_id,
        count(*) AS units,
        ifnull(sum(item_total), 0)::DECIMAL(28, 2) AS revenue
    FROM fct_order_items
    JOIN dim_products USING (product_id)
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category)
QUALIFY position <= 5
