WITH links (child_table, child_column, parent, child_values) AS (
    SELECT 'raw_orders', 'user_id', 'raw_users', list(user_id::VARCHAR) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'r_id', 'raw_restaurants', list(r_id::VARCHAR) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'r_id', 'raw_restaurants', list(r_id::VARCHAR) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'order_id', 'raw_orders', list(order_id::VARCHAR) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'f_id', 'raw_food', list(f_id) FROM raw_order_items
    UNION ALL SELECT 'raw_reviews', 'restaurant_id', 'raw_restaurants', list(restaurant_id::VARCHAR) FROM raw_reviews
    UNION ALL SELECT 'review_enriched', 'review_id', 'raw_reviews', list(review_id) FROM review_enriched
), parents AS (
    SELECT table_name AS parent, key, count(*) AS matches
    FROM (${table_keys} UNION ALL SELECT 'raw_food', f_id FROM raw_food)
    GROUP BY ALL
), children AS (
    SELECT child_table, child_column, unnest(child_values) AS key, true AS present FROM links
)
SELECT child_table, child_column, count(present) AS child_rows, count(present) - count(key) AS null_rows,
       count(key) FILTER (matches IS NULL) AS orphan_rows, count(key) FILTER (matches > 1) AS ambiguous_rows,
       count(DISTINCT key) FILTER (matches IS NULL) AS orphan_values
FROM links
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (parent, key)
GROUP BY ALL
