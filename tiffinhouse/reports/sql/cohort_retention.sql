WITH visits AS (
    SELECT user_id, order_date,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM (${current_orders})
    WHERE order_status = 'Delivered' AND user_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS size FROM visits GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / any_value(size) AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY ALL
