-- uses: delivered_cohort, zip_locations
WITH places AS (
    SELECT
        zip_code_prefix,
        [
            cos(radians(lat)) * cos(radians(lng)),
            cos(radians(lat)) * sin(radians(lng)),
            sin(radians(lat))
        ] AS on_unit_sphere
    FROM zip_locations
),
trips AS (
    SELECT *, list_distance(origin.on_unit_sphere, destination.on_unit_sphere) AS chord
    FROM raw_order_items
    JOIN delivered_cohort USING (order_id)
    JOIN raw_orders USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN places AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN places AS destination ON destination.zip_code_prefix = customer_zip_code_prefix
)
SELECT
    if(chord IS NULL, -1, floor(2 * 6371 * asin(least(chord / 2, 1)) / 250) * 250)::INT AS band_km,
    count(*) AS lines,
    avg(freight_value) AS avg_freight,
    avg(days_to_delivery) AS avg_days,
    avg(delivered_on_time::INT) AS on_time_rate
FROM trips
GROUP BY ALL
