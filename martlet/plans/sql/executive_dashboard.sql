-- uses: executive_kpis, monthly_revenue, top_categories, state_orders
FROM (
    SELECT 'kpis', 1, 'delivered', total_orders, total_revenue FROM executive_kpis
    UNION ALL
    SELECT 'months', position, strftime(month, '%Y-%m'), orders, revenue FROM monthly_revenue
    UNION ALL
    SELECT 'categories', position, product_category, orders, revenue FROM top_categories
    UNION ALL
    SELECT 'states', position, customer_state, orders, revenue
    FROM state_orders
    WHERE position <= 15
) AS panels (panel, position, label, orders, revenue)
