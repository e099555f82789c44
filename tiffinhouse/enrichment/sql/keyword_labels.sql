WITH split AS (
    SELECT review_id, comment IS NULL AS failed,
           MAP {'tasty': 'food quality', 'fresh': 'food quality', 'stale': 'food quality', 'cold': 'food quality',
                'quick': 'delivery', 'late': 'delivery', 'cheap': 'pricing', 'expensive': 'pricing',
                'friendly': 'service', 'rude': 'service', 'neat': 'packaging', 'leaked': 'packaging'} AS topics,
           [lower(word) FOR word IN regexp_extract_all(comment, '[A-Za-z]+')] AS words
    FROM raw_reviews
), found AS (
    SELECT *, [word FOR word IN words IF map_contains(topics, word)] AS keywords,
           [word FOR word IN words IF word IN ('stale', 'cold', 'late', 'expensive', 'rude', 'leaked')] AS complaints
    FROM split
), scored AS (
    SELECT *, if(len(keywords) = 0, 0, (len(keywords) - 2 * len(complaints)) / len(keywords)) AS score FROM found
)
SELECT review_id,
       CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' END AS sentiment_label,
       score AS sentiment_score, if(failed, NULL, coalesce(topics[keywords[1]], 'other')) AS topic,
       complaints[1] AS key_issue, failed
FROM scored
