SELECT month, payment_method, count(*) AS orders,
       (20000 * count(*) FILTER (order_status = 'Cancelled') + orders) // (2 * orders) / 10000 AS cancel_rate,
       CAST(coalesce(sum(sales_amount) FILTER (delivered), 0) AS BIGINT) AS gmv,
       CAST(coalesce(sum(discount) FILTER (delivered), 0) AS BIGINT) AS discounts,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS order_share
FROM (${city_orders})
GROUP BY month, payment_method
