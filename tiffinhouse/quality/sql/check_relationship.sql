SELECT user_id AS from_field, order_id
FROM raw_orders
ANTI JOIN raw_users USING (user_id)
WHERE user_id IS NOT NULL
