-- The raw orders with the groupings that marts and reports share.
SELECT *,
       trim(split_part(restaurant_city, ',', -1), ' ') AS city,
       CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
       order_status IS NOT DISTINCT FROM 'Delivered' AS delivered
FROM raw_orders
