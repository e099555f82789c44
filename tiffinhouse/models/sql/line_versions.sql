-- Every pair of a line row and a row of its order, with the times at which the two were loaded.
SELECT order_item_id, order_id, line.r_id AS restaurant_id, f_id, order_timestamp AS order_ts, order_date,
       restaurant_city AS city, price, quantity, line_amount,
       line.loaded_at AS line_loaded_at, raw_orders.loaded_at AS order_loaded_at
FROM raw_order_items AS line
JOIN raw_orders USING (order_id)
