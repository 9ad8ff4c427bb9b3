-- uses: latest_changes
SELECT
    order_id,
    if(change_type = 'delete', NULL, order_status) AS order_status,
    change_type = 'delete' AS is_deleted,
    change_id AS last_change_id,
    change_ts AS last_change_ts,
    changes
FROM latest_changes
NATURAL JOIN (SELECT order_id, count(DISTINCT change_id) AS changes FROM order_changes GROUP BY ALL)
