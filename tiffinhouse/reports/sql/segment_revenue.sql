WITH profiles AS (
    SELECT DISTINCT ON (user_id, loaded_at) * FROM raw_users ORDER BY COLUMNS(*) DESC NULLS LAST
)
SELECT CASE WHEN profiles.user_id IS NULL THEN NULL
            WHEN age IS NULL THEN 'Unknown'
            ELSE ['Gen Z', 'Millennial', 'Gen X', 'Boomer'][1 + (age >= 25)::INT + (age >= 40)::INT + (age >= 55)::INT]
       END AS age_segment,
       monthly_income, count(*) AS orders, count(DISTINCT raw_orders.user_id) AS customers,
       CAST(coalesce(sum(sales_amount) FILTER (order_status = 'Delivered'), 0) AS BIGINT) AS gmv
FROM raw_orders
ASOF LEFT JOIN profiles ON raw_orders.user_id = profiles.user_id AND raw_orders.loaded_at >= profiles.loaded_at
GROUP BY ALL
