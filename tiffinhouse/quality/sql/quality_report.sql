WITH keyed (model, column_name, source) AS (
    VALUES ('stg_orders', 'order_id', 'raw_orders'), ('stg_order_items', 'order_item_id', 'raw_order_items'),
           ('stg_restaurants', 'id', 'raw_restaurants'), ('stg_users', 'user_id', 'raw_users'),
           ('stg_reviews', 'review_id', 'raw_reviews'), ('fct_orders', 'order_id', 'raw_orders')
), verdicts (model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'unique', (SELECT count(*) FROM (${check_unique}) WHERE table_name = source) FROM keyed
    UNION ALL
    SELECT model, column_name, 'not_null',
           (SELECT count(*) FROM (${table_keys}) WHERE table_name = source AND key IS NULL)
    FROM keyed
    UNION ALL SELECT 'stg_orders', 'user_id', 'not_null', count(*) - count(user_id) FROM raw_orders
    UNION ALL SELECT 'stg_orders', 'r_id', 'not_null', count(*) - count(r_id) FROM raw_orders
    UNION ALL SELECT 'fct_orders', 'customer_id', 'relationships', count(*) FROM (${check_relationship})
    UNION ALL SELECT 'fct_orders', 'order_status', 'accepted_values', count(*) FROM (${check_accepted_values})
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM verdicts
