-- uses: billable_orders, dim_products, fct_order_items
SELECT
    grouping(month, customer_state, category_group)::INT AS level,
    month,
    customer_state,
    category_group,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    ifnull(sum(item_total), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT
        order_id,
        item_total,
        date_trunc('month', order_purchase_ts)::DATE AS month,
        ifnull(customer_state, 'Unknown') AS customer_state,
        ifnull(category_group, 'Unknown') AS category_group
    FROM fct_order_items
    SEMI JOIN billable_orders USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN dim_products USING (product_id)
)
GROUP BY CUBE (month, customer_state, category_group)
HAVING lines > 0
