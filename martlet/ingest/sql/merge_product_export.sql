-- uses: parsed_records
WITH last_records AS (
    SELECT DISTINCT ON (fields[1]) fields AS f
    FROM parsed_records
    WHERE source_name = 'products' AND verdict = 'loaded' AND fields[1] IS NOT NULL
    ORDER BY record_id DESC
),
winners AS (
    (FROM raw_products LIMIT 0)
    UNION ALL
    SELECT f[1], f[2], f[3]::INT, f[4]::INT, f[5]::INT, f[6]::INT, f[7]::INT, f[8]::INT, f[9]::INT
    FROM last_records
)
SELECT *, 'kept' AS action FROM raw_products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN raw_products USING (product_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM raw_products)
UNION ALL
SELECT *, 'updated'
FROM (FROM winners EXCEPT FROM raw_products)
SEMI JOIN raw_products USING (product_id)
