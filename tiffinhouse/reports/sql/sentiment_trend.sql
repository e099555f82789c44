SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews, count(enriched_at) AS labelled,
       reviews - labelled AS pending, count(*) FILTER (sentiment_label = 'negative') AS negative,
       labelled / reviews AS coverage,
       avg(TRY_CAST(sentiment_score AS DECIMAL(7, 6))) FILTER (sentiment_score BETWEEN -1 AND 1) AS avg_score
FROM (${current_reviews})
LEFT JOIN (${current_labels}) USING (review_id)
GROUP BY month
