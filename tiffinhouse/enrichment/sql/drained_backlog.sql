WITH calls AS (${judged_replies}),
accepted AS (
    SELECT DISTINCT ON (review_id) * FROM calls WHERE reason IS NULL ORDER BY turn
), available AS (
    SELECT review_id, max(turn) AS turns FROM calls GROUP BY review_id
)
SELECT review_id, if(turn IS NULL, 'pending', 'labelled') AS status, coalesce(turn, turns, 0) AS tries,
       sentiment_label, sentiment_score, topic, key_issue
FROM (${pending_reviews})
LEFT JOIN accepted USING (review_id)
LEFT JOIN available USING (review_id)
