WITH selected AS (
    SELECT * FROM (${mart_delivery_sla}) WHERE city IN (${selected_cities})
)
SELECT CAST(range AS INTEGER) AS order_hour, CAST(coalesce(sum(delivered_orders), 0) AS BIGINT) AS delivered_orders
FROM range(24)
LEFT JOIN selected ON selected.order_hour = range
GROUP BY range
