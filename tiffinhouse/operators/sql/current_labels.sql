SELECT DISTINCT ON (review_id) * FROM review_enriched
WHERE review_id IS NOT NULL
ORDER BY enriched_at DESC, COLUMNS(*) DESC NULLS LAST
