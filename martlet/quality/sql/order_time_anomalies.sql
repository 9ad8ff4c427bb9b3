WITH times (order_id, customer_id, status, bought, approved, shipped, delivered, promised) AS (
    FROM raw_orders
),
gaps (order_id, anomaly, gap) AS (
    SELECT order_id, 'approved_before_purchase', bought - approved FROM times
    UNION ALL SELECT order_id, 'carrier_before_approval', approved - shipped FROM times
    UNION ALL SELECT order_id, 'delivered_before_carrier', shipped - delivered FROM times
    UNION ALL SELECT order_id, 'delivered_before_purchase', bought - delivered FROM times
)
SELECT order_id, anomaly, epoch(gap) / 3600 AS gap_hours FROM gaps WHERE gap_hours > 0
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM times WHERE bought IS NULL
UNION ALL
SELECT order_id, 'no_estimate', NULL FROM times WHERE promised IS NULL
UNION ALL
SELECT order_id, 'no_delivery_time', NULL
FROM times
WHERE status = 'delivered' AND delivered IS NULL
