-- uses: fct_reviews
SELECT
    date_trunc('month', review_creation_ts)::DATE AS month,
    count(*) AS reviews,
    count(*) FILTER (review_score >= 4) AS positive,
    count(*) FILTER (review_score = 3) AS neutral,
    count(*) FILTER (review_score <= 2) AS negative,
    count(*) FILTER (has_comment_title) AS titled,
    count(*) - count(review_answer_ts) AS unanswered,
    median(hours_to_response) AS median_hours_to_response
FROM fct_reviews
WHERE review_creation_ts IS NOT NULL
GROUP BY ALL
