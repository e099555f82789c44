SELECT 'sentiment_label' AS breakdown, sentiment_label AS value, count(*) AS reviews FROM review_enriched GROUP BY 2
UNION ALL
SELECT 'topic', topic, count(*) FROM review_enriched GROUP BY 2
