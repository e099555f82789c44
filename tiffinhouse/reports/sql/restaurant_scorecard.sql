WITH sales AS (
    SELECT r_id AS restaurant_id, count(*) AS orders, count(*) FILTER (order_status = 'Cancelled') AS cancelled,
           sum(sales_amount) FILTER (order_status = 'Delivered') AS revenue,
           round(quantile_cont(delivery_time_min, 0.9) FILTER (order_status = 'Delivered'), 1) AS p90_minutes
    FROM (${current_orders})
    GROUP BY ALL
), opinions AS (
    SELECT restaurant_id, topic, sentiment_label = 'negative' AS negative
    FROM (${current_reviews})
    LEFT JOIN (${current_labels}) USING (review_id)
), counts AS (
    SELECT restaurant_id, count(*) AS reviews, count(*) FILTER (negative) AS negative_reviews FROM opinions GROUP BY ALL
), complaints AS (
    SELECT restaurant_id, topic AS main_complaint
    FROM opinions
    WHERE negative AND topic IS NOT NULL
    GROUP BY restaurant_id, topic
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY count(*) DESC, topic) = 1
)
SELECT restaurant_id, coalesce(orders, 0) AS orders, coalesce(cancelled, 0) AS cancelled,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, p90_minutes, coalesce(reviews, 0) AS reviews,
       coalesce(negative_reviews, 0) AS negative_reviews, main_complaint
FROM sales
FULL JOIN counts USING (restaurant_id)
LEFT JOIN complaints USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
