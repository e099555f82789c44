-- Odd steps hold restaurant effects and even steps customer effects; step 19 is the tenth for restaurants.
WITH RECURSIVE rated AS (
    SELECT user_id, r_id, customer_rating AS stars, avg(customer_rating) OVER () AS mean
    FROM raw_orders
    WHERE user_id IS NOT NULL AND r_id IS NOT NULL AND customer_rating BETWEEN 1 AND 5
), directed AS (
    SELECT 0 AS parity, user_id AS id, r_id AS next_id, stars - mean AS deviation FROM rated
    UNION ALL
    SELECT 1, r_id, user_id, stars - mean FROM rated
), effects (step, id, effect) AS (
    SELECT DISTINCT 0, user_id, CAST(0 AS DOUBLE) FROM rated
    UNION ALL
    SELECT step + 1, next_id, sum(deviation - effect) / (count(*) + 5)
    FROM effects
    JOIN directed ON directed.id = effects.id AND parity = step % 2
    WHERE step < 19
    GROUP BY step, next_id
)
SELECT r_id AS restaurant_id, count(*) AS ratings, avg(stars) AS mean_rating, mean + effect AS adjusted_rating
FROM rated
JOIN effects ON id = r_id AND step = 19
GROUP BY r_id, mean, effect
