SELECT DISTINCT ON (review_id) * FROM raw_reviews
WHERE review_id IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
