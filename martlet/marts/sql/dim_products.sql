SELECT
    product.product_id,
    product.product_category AS product_category_raw,
    ifnull(label.category_clean, 'Unknown') AS product_category,
    ifnull(label.category_group, 'Unknown') AS category_group,
    product.* EXCLUDE (product_id, product_category),
    TRY_CAST(product_length_cm::HUGEINT * product_height_cm * product_width_cm AS BIGINT)
        AS product_volume_cm3
FROM raw_products AS product
LEFT JOIN category_map AS label
    ON nullif(product.product_category, '') IS NOT DISTINCT FROM nullif(product_category_raw, '')
