WITH sales AS (
    SELECT trim(split_part(restaurant_city, ',', -1), ' ') AS city, f_id,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(line_amount), 0) AS BIGINT) AS revenue
    FROM (${current_lines})
    JOIN (${current_orders}) USING (order_id)
    WHERE order_status = 'Delivered' AND restaurant_city IS NOT NULL AND f_id IS NOT NULL
    GROUP BY ALL
)
SELECT city, f_id, (SELECT min(item) FROM raw_food WHERE raw_food.f_id = sales.f_id) AS food_name, units, revenue,
       CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, f_id) AS INTEGER) AS dish_rank
FROM sales
QUALIFY dish_rank <= 10
