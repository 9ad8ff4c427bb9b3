SELECT
    change_id,
    order_id,
    order_status,
    change_ts + INTERVAL 7 DAY AS deadline_ts,
    lead(change_ts) OVER (PARTITION BY order_id ORDER BY change_ts, change_id) AS resumed_ts
FROM (SELECT DISTINCT * FROM order_changes)
QUALIFY change_type <> 'delete'
    AND order_status IN ('created', 'processing', 'shipped')
    AND ifnull(resumed_ts, max(change_ts) OVER ()) > deadline_ts
