WITH timed AS (
    SELECT r_id,
           delivery_time_min
               - CAST(quantile_cont(delivery_time_min, 0.9) OVER (PARTITION BY city, order_hour) AS DECIMAL(21, 1))
               AS excess
    FROM (${city_orders})
    WHERE delivered AND city IS NOT NULL AND order_hour IS NOT NULL AND delivery_time_min IS NOT NULL
)
SELECT r_id AS restaurant_id, count(*) AS deliveries, count(*) FILTER (excess > 0) AS breaches,
       breaches / deliveries AS breach_rate, CAST(sum(greatest(excess, 0)) AS DOUBLE) AS excess_minutes
FROM timed
WHERE r_id IS NOT NULL
GROUP BY r_id
