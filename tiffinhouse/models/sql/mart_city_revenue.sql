WITH sums AS (
    SELECT month, city, count(*) AS orders, count(*) FILTER (delivered) AS delivered_orders,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled, sum(if(delivered, sales_amount, 0)) AS gmv
    FROM (${city_orders})
    GROUP BY month, city
), totalled AS (
    SELECT *, sum(gmv) OVER (PARTITION BY city) AS city_gmv FROM sums
)
-- Halves are rounded away from zero in whole-number arithmetic.
SELECT month, city, orders, delivered_orders,
       (20000 * cancelled + orders) // (2 * orders) / 10000 AS cancel_rate,
       CAST(gmv AS BIGINT) AS gmv,
       sign(gmv) * ((200 * abs(gmv) + delivered_orders) // (2 * nullif(delivered_orders, 0))) / 100 AS aov
FROM totalled
QUALIFY dense_rank() OVER (ORDER BY city_gmv DESC NULLS LAST, city NULLS LAST) <= 15 AND city IS NOT NULL
