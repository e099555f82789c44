WITH loads AS (
    SELECT 'raw_users' AS table_name, CAST(loaded_at AS DATE) AS load_day FROM raw_users
    UNION ALL SELECT 'raw_orders', CAST(loaded_at AS DATE) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', CAST(loaded_at AS DATE) FROM raw_order_items
    UNION ALL SELECT 'raw_reviews', CAST(loaded_at AS DATE) FROM raw_reviews
), days AS (
    SELECT table_name, CAST(unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS DATE) AS load_day
    FROM loads
    GROUP BY table_name
), volumes AS (
    SELECT table_name, load_day, count(loads.load_day) AS row_count,
           avg(count(loads.load_day)) OVER (
               PARTITION BY table_name, isodow(load_day) ORDER BY load_day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS usual_rows
    FROM days
    LEFT JOIN loads USING (table_name, load_day)
    GROUP BY table_name, load_day
)
SELECT *, (abs(row_count - usual_rows) > greatest(usual_rows / 2, 4 * sqrt(usual_rows + 1))) IS TRUE AS unusual
FROM volumes
