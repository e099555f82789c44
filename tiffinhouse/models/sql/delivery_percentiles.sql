SELECT city, order_hour, count(*) AS delivered_orders,
       round(quantile_cont(delivery_time_min, 0.5), 1) AS p50,
       round(quantile_cont(delivery_time_min, 0.9), 1) AS p90
FROM (${city_orders})
WHERE delivered
GROUP BY city, order_hour
