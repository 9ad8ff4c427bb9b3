-- uses: product_links
WITH RECURSIVE labels (product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT target, min(changed.group_id)
    FROM labels AS changed
    JOIN product_links ON source = changed.product_id
    JOIN recurring.labels AS known ON known.product_id = target
    WHERE changed.group_id < known.group_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
