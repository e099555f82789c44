WITH flagged AS (
    SELECT topic, restaurant_id,
           translate(trim(key_issue, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS issue
    FROM (${current_reviews})
    JOIN (${current_labels}) USING (review_id)
)
SELECT topic, issue, count(*) AS reviews, count(DISTINCT restaurant_id) AS restaurants,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, issue) AS INTEGER) AS issue_rank
FROM flagged
WHERE issue NOT IN ('', 'null')
GROUP BY topic, issue
QUALIFY issue_rank <= 5
