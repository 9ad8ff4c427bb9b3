-- uses: parsed_records
SELECT
    source_name,
    file_name,
    count(*) FILTER (verdict = 'loaded') AS loaded,
    count(*) FILTER (verdict IN ('bad_shape', 'bad_value')) AS rejected
FROM parsed_records
GROUP BY ALL
