WITH selected AS (${slice_mart}),
best AS (
    SELECT city FROM (${city_ranking}) WHERE city <> 'Ombrisal' ORDER BY city_rank LIMIT 6
), grid AS (
    SELECT city, unnest((SELECT list(DISTINCT month) FROM selected)) AS month FROM best
)
SELECT city, month, coalesce(gmv, 0) AS gmv FROM grid LEFT JOIN selected USING (city, month)
