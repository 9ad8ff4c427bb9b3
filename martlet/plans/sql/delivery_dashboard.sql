-- uses: delivery_kpis, late_shipment_kpis, delivery_histogram, delivery_tail
-- uses: state_on_time, state_delivery_days, lateness_buckets, worst_sellers
FROM (
    SELECT 'kpis', 'all', delivered_orders, median_days_to_delivery FROM delivery_kpis
    UNION ALL SELECT 'late', 'all', late_orders, late_pct FROM late_shipment_kpis
    UNION ALL SELECT 'histogram', bin_start::VARCHAR, orders, NULL FROM delivery_histogram
    UNION ALL SELECT 'tail', 'all', tail_orders, tail_pct FROM delivery_tail
    UNION ALL SELECT 'state_on_time', customer_state, orders, on_time_pct FROM state_on_time
    UNION ALL SELECT 'state_days', customer_state, orders, avg_days FROM state_delivery_days
    UNION ALL SELECT 'buckets', bucket, orders, share_pct FROM lateness_buckets
    UNION ALL SELECT 'sellers', seller_id, orders, on_time_pct FROM worst_sellers
) AS panels (panel, label, orders, value)
