SELECT call_id, review_id, sentiment_label, sentiment_score, topic, key_issue
FROM (${judged_replies})
WHERE reason IS NULL
