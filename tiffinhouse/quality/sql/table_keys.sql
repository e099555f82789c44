SELECT 'raw_orders' AS table_name, CAST(order_id AS VARCHAR) AS key FROM raw_orders
UNION ALL SELECT 'raw_order_items', CAST(order_item_id AS VARCHAR) FROM raw_order_items
UNION ALL SELECT 'raw_restaurants', CAST(id AS VARCHAR) FROM raw_restaurants
UNION ALL SELECT 'raw_users', CAST(user_id AS VARCHAR) FROM raw_users
UNION ALL SELECT 'raw_reviews', review_id FROM raw_reviews
