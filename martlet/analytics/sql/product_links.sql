-- uses: products_bought_together
SELECT product_a AS source, product_b AS target, pair_orders AS weight FROM products_bought_together
UNION ALL
SELECT product_b, product_a, pair_orders FROM products_bought_together
