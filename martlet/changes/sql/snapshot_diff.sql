-- uses: upsert_orders
WITH before AS (
    SELECT order_id, order_status AS old_status, [UNPACK(COLUMNS(*)::VARCHAR)] AS old_cells
    FROM raw_orders
),
after AS (
    SELECT
        order_id,
        order_status AS new_status,
        [UNPACK(COLUMNS(* EXCLUDE last_change_id)::VARCHAR)] AS new_cells,
        [UNPACK(alias(COLUMNS(* EXCLUDE last_change_id)))] AS names
    FROM upsert_orders
)
SELECT
    order_id,
    CASE
        WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed' ELSE 'changed'
    END AS difference,
    CASE WHEN difference = 'changed' THEN
        array_to_string(
            [name FOR name, i IN names IF old_cells[i] IS DISTINCT FROM new_cells[i]], ','
        )
    END AS changed_columns,
    old_status,
    new_status
FROM before
FULL JOIN after USING (order_id)
WHERE difference <> 'changed' OR changed_columns <> ''
