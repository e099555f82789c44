SELECT count(*) FILTER (feed = 'reviews') AS total_reviews, count(*) FILTER (feed = 'restaurants') AS total_restaurants,
       count(*) FILTER (feed = 'orders') AS total_orders, count(*) FILTER (feed = 'users') AS total_users
FROM (
    SELECT 'reviews' AS feed FROM raw_reviews
    UNION ALL SELECT 'restaurants' FROM raw_restaurants
    UNION ALL SELECT 'orders' FROM raw_orders
    UNION ALL SELECT 'users' FROM raw_users
)
