-- Every raw order row in the shape of the order fact, with the time of its load.
SELECT order_id, order_timestamp, order_date, user_id AS customer_id, r_id AS restaurant_id,
       restaurant_city AS city, cuisine, payment_method, order_status,
       order_status IS NOT DISTINCT FROM 'Delivered' AS is_delivered,
       items_count, sales_qty, subtotal, discount, delivery_fee, gst, sales_amount, customer_rating,
       delivery_time_min, loaded_at
FROM raw_orders
