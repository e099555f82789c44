WITH metrics AS (
    SELECT month, unnest(['orders', 'gmv', 'aov', 'cancel_pct']) AS metric,
           unnest([orders, gmv, aov, cancel_pct]) AS value
    FROM (${period_kpis})
), latest AS (
    SELECT metric, list(value ORDER BY month DESC)[1] AS current_value,
           list(value ORDER BY month DESC)[2] AS previous_value
    FROM metrics
    GROUP BY metric
)
SELECT *, 100 * (current_value - previous_value) / nullif(previous_value, 0) AS pct_change,
       CASE WHEN pct_change IS NULL THEN NULL
            WHEN abs(pct_change) < 0.5 THEN 'flat'
            WHEN (pct_change > 0) = (metric = 'cancel_pct') THEN 'down'
            ELSE 'up' END AS trend
FROM latest
