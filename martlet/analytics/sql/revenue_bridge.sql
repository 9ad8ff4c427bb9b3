-- uses: billable_orders, dim_products
WITH monthly AS (
    SELECT
        product_id,
        date_trunc('month', order_purchase_ts)::DATE AS month,
        count(*) AS units,
        sum(price) AS amount
    FROM raw_order_items
    JOIN billable_orders USING (order_id)
    WHERE price IS NOT NULL
    GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly),
compared AS (
    SELECT
        ifnull(monthly.product_id, shifted.product_id) AS product_id,
        ifnull(monthly.month, shifted.month) AS month,
        monthly.amount AS later,
        shifted.amount AS earlier,
        (monthly.units - shifted.units) * (earlier * 100)::HUGEINT // shifted.units AS volume_cents,
        volume_cents::DECIMAL(30, 0) * 0.01 AS volume
    FROM monthly
    FULL JOIN shifted
        ON monthly.product_id IS NOT DISTINCT FROM shifted.product_id
        AND monthly.month = shifted.month
)
SELECT
    month,
    ifnull(category_group, 'Unknown') AS category_group,
    ifnull(sum(earlier), 0)::DECIMAL(28, 2) AS previous_sales,
    ifnull(sum(volume), 0)::DECIMAL(28, 2) AS volume_effect,
    ifnull(sum(later - earlier - volume), 0)::DECIMAL(28, 2) AS price_effect,
    sum(if(earlier IS NULL, later, 0))::DECIMAL(28, 2) AS gained,
    sum(if(later IS NULL, -earlier, 0))::DECIMAL(28, 2) AS lost,
    ifnull(sum(later), 0)::DECIMAL(28, 2) AS sales
FROM compared
LEFT JOIN dim_products USING (product_id)
WHERE month <= (SELECT max(month) FROM monthly)
GROUP BY ALL
