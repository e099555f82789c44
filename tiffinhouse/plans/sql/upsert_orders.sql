WITH batches AS (
    SELECT order_id, CASE WHEN loaded_at < '2026-01-01' THEN 1 WHEN loaded_at < '2026-04-01' THEN 2 ELSE 3 END AS batch
    FROM raw_orders
)
SELECT order_id, order_timestamp, order_date, user_id AS customer_id, r_id AS restaurant_id, order_status,
       sales_amount, min(batch) AS first_batch, max(batch) AS last_batch
FROM (${current_orders})
JOIN batches USING (order_id)
GROUP BY ALL
