SELECT model, if(starts_with(model, 'stg_'), 'view', 'table') AS kind, row_count, CAST(total AS BIGINT) AS total
FROM (
    SELECT 'stg_restaurants' AS model, count(*) AS row_count, NULL AS total FROM raw_restaurants
    UNION ALL SELECT 'stg_users', count(*), NULL FROM raw_users
    UNION ALL SELECT 'stg_food', count(*), NULL FROM raw_food
    UNION ALL SELECT 'stg_menu', count(*), NULL FROM raw_menu
    UNION ALL SELECT 'stg_orders', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'stg_order_items', count(*), NULL FROM raw_order_items
    UNION ALL SELECT 'stg_reviews', count(*), NULL FROM raw_reviews
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM raw_users
    UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM raw_restaurants
    UNION ALL SELECT 'dim_food', count(*), NULL FROM raw_food
    UNION ALL SELECT 'dim_date', DATE '2027-01-01' - DATE '2024-01-01', NULL
    UNION ALL SELECT 'fct_orders', count(*), sum(sales_amount) FROM raw_orders
    UNION ALL SELECT 'fact_order_items', count(*), sum(line_amount) FROM (${fact_order_items})
    UNION ALL SELECT 'mart_city_revenue', count(*), sum(gmv) FROM (${mart_city_revenue})
    UNION ALL SELECT 'mart_delivery_sla', count(*), sum(delivered_orders) FROM (${mart_delivery_sla})
    UNION ALL SELECT 'mart_restaurant_performance', count(*), sum(revenue) FROM (${mart_restaurant_performance})
)
