WITH judged AS (
    SELECT model,
           (sentiment_label IN ('positive', 'negative', 'neutral')) IS NOT TRUE AS sentiment,
           (sentiment_score BETWEEN -1 AND 1) IS NOT TRUE AS score,
           (topic IN ('food quality', 'delivery', 'pricing', 'service', 'packaging', 'other')) IS NOT TRUE AS subject,
           (key_issue = 'null' OR len(regexp_extract_all(key_issue, '[^ \t\r\n]+')) NOT BETWEEN 1 AND 6) IS TRUE
               AS issue
    FROM review_enriched
)
SELECT model, count(*) AS labels, count(*) FILTER (sentiment) AS bad_sentiment, count(*) FILTER (score) AS bad_score,
       count(*) FILTER (subject) AS bad_topic, count(*) FILTER (issue) AS bad_issue,
       count(*) FILTER (NOT (sentiment OR score OR subject OR issue)) AS valid
FROM judged
GROUP BY model
