WITH children AS (
    SELECT
        'raw_customers' AS table_name,
        'customer_zip_code_prefix' AS column_name,
        'raw_geolocation' AS parent_table,
        'geolocation_zip_code_prefix' AS parent_column,
        customer_zip_code_prefix AS missing_value
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', 'raw_geolocation', 'geolocation_zip_code_prefix',
        seller_zip_code_prefix
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', 'product_category', 'category_map', 'product_category_raw', product_category
    FROM raw_products
),
parents AS (
    SELECT 'raw_geolocation' AS parent_table, geolocation_zip_code_prefix AS missing_value
    FROM raw_geolocation
    UNION
    SELECT 'category_map', product_category_raw FROM category_map
)
SELECT children.*, count(*) AS row_count
FROM children
ANTI JOIN parents USING (parent_table, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
