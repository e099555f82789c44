SELECT review_id, first(comment ORDER BY loaded_at DESC, comment DESC NULLS LAST) AS comment,
       row_number() OVER (ORDER BY review_id) <= 5 AS in_next_batch
FROM raw_reviews
ANTI JOIN review_enriched USING (review_id)
WHERE review_id IS NOT NULL
GROUP BY review_id
