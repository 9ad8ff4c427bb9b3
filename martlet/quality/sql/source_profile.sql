WITH measured AS (
    SELECT 'raw_orders' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_payments' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_payments
    UNION ALL BY NAME
    SELECT 'raw_order_reviews' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_order_reviews
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, list(COLUMNS(*)::VARCHAR) FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, list(COLUMNS(*)::VARCHAR)
    FROM (
        SELECT * REPLACE (
            if(geolocation_lat = 0, 0, geolocation_lat) AS geolocation_lat,
            if(geolocation_lng = 0, 0, geolocation_lng) AS geolocation_lng
        )
        FROM raw_geolocation
    )
),
cells_by_column AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cells
)
SELECT
    table_name,
    column_name,
    ifnull(len(cells), 0) AS row_count,
    ifnull(len([cell FOR cell IN cells IF cell IS NULL]), 0) AS null_count,
    ifnull(len([cell FOR cell IN cells IF cell = '']), 0) AS empty_count,
    ifnull(list_unique(cells), 0)::BIGINT AS distinct_count
FROM information_schema.columns
NATURAL LEFT JOIN cells_by_column
WHERE table_name IN (SELECT table_name FROM measured)
