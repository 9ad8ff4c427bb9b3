SELECT zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT zip_code_prefix, lat, lng
    FROM raw_geolocation AS observed (zip_code_prefix, lat, lng)
    WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
)
GROUP BY ALL
