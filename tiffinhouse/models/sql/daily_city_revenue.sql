WITH calendar AS (
    SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
), sums AS (
    SELECT city, order_date AS date_day, count(*) AS orders, count(*) FILTER (delivered) AS delivered_orders,
           sum(sales_amount) FILTER (delivered) AS gmv
    FROM (${city_orders})
    WHERE city IS NOT NULL AND order_date IN (SELECT date_day FROM calendar)
    GROUP BY ALL
), grid AS (
    SELECT city, unnest((SELECT list(date_day) FROM calendar)) AS date_day FROM (SELECT DISTINCT city FROM sums)
), filled AS (
    SELECT city, date_day, isodow(date_day) >= 6 AS is_weekend, coalesce(orders, 0) AS orders,
           coalesce(delivered_orders, 0) AS delivered_orders, CAST(coalesce(gmv, 0) AS BIGINT) AS gmv
    FROM grid
    LEFT JOIN sums USING (city, date_day)
)
SELECT *,
       sign(gmv) * ((200 * abs(gmv) + delivered_orders) // (2 * nullif(delivered_orders, 0))) / 100 AS aov,
       CAST(sum(gmv) OVER (PARTITION BY city ORDER BY date_day ROWS 6 PRECEDING) AS BIGINT) AS gmv_7d
FROM filled
