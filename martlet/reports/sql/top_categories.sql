-- uses: fct_order_items, dim_products
SELECT
    row_number() OVER (ORDER BY revenue DESC, product_category, category_group)::INT AS position, *
FROM (
    SELECT
        product_category,
        category_group,
        count(DISTINCT order_id) AS orders,
        ifnull(sum(item_total), 0)::DECIMAL(28, 2) AS revenue
    FROM fct_order_items
    JOIN dim_products USING (product_id)
    GROUP BY ALL
)
QUALIFY position <= 10
