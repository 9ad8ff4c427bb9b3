-- uses: fct_order_items, delivered_cohort, order_review_summary
WITH seller_lines AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS opens_order
    FROM fct_order_items
    LEFT JOIN (SELECT order_id, order_delivered_carrier_ts FROM raw_orders) USING (order_id)
    LEFT JOIN delivered_cohort USING (order_id)
    LEFT JOIN order_review_summary USING (order_id)
)
SELECT
    seller_id,
    seller_state,
    count(order_id) AS lines,
    count(DISTINCT order_id) AS orders,
    ifnull(sum(item_total), 0)::DECIMAL(28, 2) AS revenue,
    avg(delivered_on_time::INT) FILTER (opens_order) AS on_time_rate,
    avg((order_delivered_carrier_ts > shipping_limit_ts)::INT) AS late_handover_rate,
    avg(avg_review_score) FILTER (opens_order) AS avg_review_score
FROM raw_sellers
LEFT JOIN seller_lines USING (seller_id)
GROUP BY ALL
