-- uses: parsed_records
SELECT
    fields[1] AS review_id,
    fields[2] AS order_id,
    fields[3]::INT AS review_score,
    fields[4] AS review_comment_title,
    fields[5]::TIMESTAMP AS review_creation_ts,
    fields[6]::TIMESTAMP AS review_answer_ts
FROM parsed_records
WHERE source_name = 'order_reviews' AND verdict = 'loaded'
