-- One letter per field: text, integer, money, degrees or a wall-clock moment.
WITH layouts (source_name, kinds) AS (
    VALUES
        ('orders', 'tttwwwww'),
        ('customers', 'ttttt'),
        ('order_items', 'tittwmm'),
        ('payments', 'titim'),
        ('order_reviews', 'ttitww'),
        ('products', 'ttiiiiiii'),
        ('sellers', 'tttt'),
        ('geolocation', 'tddtt')
)
SELECT
    *,
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written,
    [nullif(if(w ^@ '"', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS fields,
    [
        f IS NULL OR CASE kinds[i]
            WHEN 't' THEN true
            WHEN 'i' THEN regexp_full_match(f, '-?\d+') AND TRY_CAST(f AS INT) IS NOT NULL
            WHEN 'm' THEN regexp_full_match(f, '-?0*\d{1,16}(\.\d\d?)?')
            WHEN 'd' THEN regexp_full_match(f, '-?\d+(\.\d+)?') AND isfinite(TRY_CAST(f AS DOUBLE))
            ELSE len(f) = 19 AND f = TRY_CAST(f AS TIMESTAMP)::VARCHAR
        END IS TRUE
        FOR f, i IN fields
    ] AS readable,
    CASE
        WHEN record_no = 0 THEN 'header'
        WHEN array_to_string(written, ',') <> record_text THEN 'bad_shape'
        WHEN len(fields) <> len(kinds) THEN 'bad_shape'
        WHEN list_bool_and(readable) THEN 'loaded'
        ELSE 'bad_value'
    END AS verdict
FROM csv_records
JOIN layouts USING (source_name)
