WITH states AS (
    SELECT DISTINCT
        order_id, change_ts, change_id, if(change_type = 'delete', 'deleted', order_status) AS state
    FROM order_changes
),
starts AS (
    FROM states
    WINDOW earlier AS (PARTITION BY order_id ORDER BY change_ts, change_id)
    QUALIFY row_number() OVER earlier = 1 OR state IS DISTINCT FROM lag(state) OVER earlier
)
SELECT
    order_id,
    (row_number() OVER history)::INT AS version,
    state,
    change_ts AS valid_from,
    lead(change_ts) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY change_ts, change_id)
