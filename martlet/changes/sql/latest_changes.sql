SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY change_ts DESC, change_id DESC
