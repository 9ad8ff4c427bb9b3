-- uses: latest_changes
SELECT * EXCLUDE (change_id, change_type, change_ts, arrival_ts), change_id AS last_change_id
FROM latest_changes
WHERE change_type <> 'delete'
UNION ALL BY NAME
FROM raw_orders
ANTI JOIN order_changes USING (order_id)
