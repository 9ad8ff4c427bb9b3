-- uses: parsed_records
SELECT
    source_name,
    count(DISTINCT file_name) AS files,
    count(*) FILTER (verdict <> 'header') AS records,
    count(*) FILTER (verdict = 'loaded') AS loaded,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    sum(if(verdict = 'loaded', len(fields) - list_count(fields), 0))::BIGINT AS null_fields
FROM parsed_records
GROUP BY ALL
