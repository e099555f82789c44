SELECT review_id, sentiment_label, sentiment_score, topic, key_issue, 'recorded' AS model
FROM (${pending_reviews})
JOIN (${judged_replies}) USING (review_id)
WHERE turn = 1 AND reason IS NULL
