SELECT unnest(list_filter(
           [if(order_id IS NULL, 'order_id', NULL), if(user_id IS NULL, 'user_id', NULL),
            if(r_id IS NULL, 'r_id', NULL)],
           lambda name: name IS NOT NULL
       )) AS column_name,
       order_id, user_id, r_id, order_timestamp, loaded_at
FROM raw_orders
