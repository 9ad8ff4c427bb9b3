SELECT
    date_trunc('hour', change_ts) AS hour_start,
    if(change_type = 'delete', 'deleted', ifnull(order_status, 'Unknown')) AS state,
    count(DISTINCT change_id) AS changes
FROM order_changes
WHERE arrival_ts <= change_ts + INTERVAL 48 HOUR
GROUP BY ALL
