-- uses: fct_order_items, dim_products
SELECT
    product_category,
    count(*) AS sellers,
    sum(earned)::DECIMAL(28, 2) AS revenue,
    first(seller_id ORDER BY earned DESC, seller_id) AS top_seller_id,
    max(share) AS top_seller_share,
    1 / sum(share * share) AS effective_sellers
FROM (
    SELECT
        product_category,
        seller_id,
        sum(item_total) AS earned,
        earned::DOUBLE / (sum(earned) OVER (PARTITION BY product_category))::DOUBLE AS share
    FROM fct_order_items
    JOIN dim_products USING (product_id)
    WHERE seller_id IS NOT NULL
    GROUP BY product_category, seller_id
    HAVING earned > 0
)
GROUP BY product_category
