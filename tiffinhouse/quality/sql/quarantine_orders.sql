SELECT order_id, user_id, r_id, order_status, loaded_at,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN user_id IS NULL THEN 'null_user_id'
            WHEN r_id IS NULL THEN 'null_r_id'
            WHEN user_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL) THEN 'unknown_customer'
            WHEN order_status NOT IN ('Delivered', 'Cancelled', 'Refunded') THEN 'bad_status' END AS reason
FROM raw_orders
WINDOW newest_first AS (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_timestamp DESC, order_date DESC, user_id DESC, r_id DESC, restaurant_city DESC,
             cuisine DESC, payment_method DESC, order_status DESC
)
QUALIFY reason IS NOT NULL
