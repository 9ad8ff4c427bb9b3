-- uses: order_status_history
SELECT
    earlier.state AS from_state,
    later.state AS to_state,
    count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_state) AS share,
    avg(epoch(earlier.valid_to - earlier.valid_from) / 3600) AS avg_hours_before
FROM order_status_history AS earlier
JOIN order_status_history AS later
    ON later.order_id = earlier.order_id AND later.version = earlier.version + 1
GROUP BY from_state, to_state
