WITH touched AS (
    SELECT month
    FROM (${city_orders})
    WHERE order_id IN (SELECT order_id FROM raw_orders WHERE loaded_at >= '2026-06-01')
), sales AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           trim(split_part(restaurant_city, ',', -1), ' ') AS city, count(*) AS orders,
           CAST(coalesce(sum(sales_amount) FILTER (order_status = 'Delivered'), 0) AS BIGINT) AS gmv
    FROM (${current_orders})
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(month IN (SELECT month FROM touched), 2, 1) AS build_no FROM sales
