SELECT rating, sentiment_label, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM (${current_reviews})
JOIN (${current_labels}) USING (review_id)
GROUP BY rating, sentiment_label
