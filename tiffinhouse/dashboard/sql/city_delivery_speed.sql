WITH sums AS (
    SELECT city, sum(CAST(coalesce(p50, 0) * 10 AS BIGINT) * delivered_orders) AS tenths,
           sum(delivered_orders) AS deliveries
    FROM (${mart_delivery_sla})
    WHERE city IN (${selected_cities})
    GROUP BY city
)
SELECT city, sign(tenths) * ((2 * abs(tenths) + deliveries) // (2 * deliveries)) / 10 AS minutes,
       CAST(row_number() OVER (ORDER BY tenths / deliveries, city) AS INTEGER) AS speed_rank
FROM sums
