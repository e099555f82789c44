WITH loads AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_day,
           min(CAST(loaded_at AS DATE)) OVER (PARTITION BY order_id) AS first_day
    FROM raw_orders
    WHERE order_id IS NOT NULL
), days AS (
    SELECT load_day, max(order_timestamp) AS latest FROM loads GROUP BY load_day
), runs AS (
    SELECT run.load_day, coalesce(max(earlier.latest), TIMESTAMP '1900-01-01') AS mark
    FROM days AS run
    JOIN days AS earlier ON earlier.load_day < run.load_day
    GROUP BY run.load_day
)
SELECT order_id, order_timestamp, loaded_at, order_status, sales_amount, mark,
       CASE WHEN order_timestamp IS NULL THEN 'no_timestamp'
            WHEN first_day < load_day THEN 'known_order'
            WHEN order_timestamp = mark THEN 'at_mark'
            ELSE 'late' END AS reason
FROM loads
JOIN runs USING (load_day)
WHERE (order_timestamp > mark) IS NOT TRUE
