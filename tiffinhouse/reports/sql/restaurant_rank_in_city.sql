WITH sales AS (
    SELECT city, r_id AS restaurant_id, count(*) AS orders,
           CAST(coalesce(sum(sales_amount) FILTER (delivered), 0) AS BIGINT) AS revenue
    FROM (${city_orders})
    WHERE city IS NOT NULL AND r_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, restaurant_id) AS INTEGER) AS revenue_rank,
       revenue / nullif(sum(revenue) OVER (PARTITION BY city), 0) AS city_share
FROM sales
QUALIFY revenue_rank <= 20
