-- uses: delivered_cohort
WITH shipments AS (
    SELECT DISTINCT
        order_id,
        seller_id,
        order_purchase_ts AS bought,
        order_delivered_customer_ts AS delivered,
        delivered_on_time
    FROM raw_order_items
    JOIN raw_orders USING (order_id)
    LEFT JOIN delivered_cohort USING (order_id)
    WHERE seller_id IS NOT NULL AND order_purchase_ts IS NOT NULL
)
SELECT
    this.order_id,
    this.seller_id,
    count(earlier.delivered_on_time) AS prior_deliveries,
    count(*) FILTER (earlier.delivered_on_time) AS prior_on_time,
    avg(earlier.delivered_on_time::INT) AS prior_on_time_rate
FROM shipments AS this
LEFT JOIN shipments AS earlier
    ON earlier.seller_id = this.seller_id
    AND earlier.delivered >= this.bought - INTERVAL 90 DAY
    AND earlier.delivered < this.bought
GROUP BY ALL
