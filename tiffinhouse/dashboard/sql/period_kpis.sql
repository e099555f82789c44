SELECT month, CAST(sum(orders) AS BIGINT) AS orders, CAST(coalesce(sum(gmv), 0) AS BIGINT) AS gmv,
       coalesce(sum(gmv) / nullif(sum(delivered_orders), 0), 0) AS aov,
       CAST(100 * sum(CAST(cancel_rate AS DECIMAL(5, 4)) * orders) AS DOUBLE) / sum(orders) AS cancel_pct
FROM (${slice_mart})
GROUP BY month
