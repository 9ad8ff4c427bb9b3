-- uses: fct_reviews
SELECT 'fct_reviews' AS table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'review_score' AS column_name, review_score::VARCHAR AS value
    FROM fct_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'review_sentiment', review_sentiment
    FROM fct_reviews
    WHERE review_sentiment NOT IN ('positive', 'neutral', 'negative')
)
GROUP BY ALL
