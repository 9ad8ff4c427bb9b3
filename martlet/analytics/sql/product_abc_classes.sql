-- uses: fct_order_items
WITH sales AS (
    SELECT product_id, sum(item_total)::DECIMAL(28, 2) AS revenue
    FROM fct_order_items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT
    product_id,
    row_number() OVER ranking AS position,
    revenue,
    sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN 5 * (sum(revenue) OVER ranking - revenue) < 4 * sum(revenue) OVER () THEN 'A'
        WHEN 20 * (sum(revenue) OVER ranking - revenue) < 19 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM sales
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
