WITH verdicts AS (${quality_report}),
-- Every checked model that a model is built on, directly or not.
ancestry (model, ancestors) AS (
    VALUES ('dim_customer', ['stg_users']), ('dim_restaurants', ['stg_restaurants']), ('fct_orders', ['stg_orders']),
           ('fact_order_items', ['stg_orders', 'stg_order_items']),
           ('mart_city_revenue', ['stg_orders', 'fct_orders']), ('mart_delivery_sla', ['stg_orders', 'fct_orders']),
           ('mart_restaurant_performance', ['stg_orders', 'fct_orders', 'stg_restaurants'])
), failing AS (
    SELECT model, count(*) AS checks
    FROM verdicts
    WHERE should_error
      AND NOT (check_name = 'relationships' AND (SELECT bool_or(should_error) FROM verdicts WHERE model = 'stg_users'))
    GROUP BY model
), judged AS (
    SELECT *, coalesce(list_has_any(ancestors, (SELECT list(model) FROM failing)), false) AS skipped
    FROM (${model_sizes})
    LEFT JOIN ancestry USING (model)
    LEFT JOIN failing USING (model)
)
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN checks > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, CAST(coalesce(checks, 0) AS INTEGER)) AS failed_checks,
       if(skipped, NULL, row_count) AS row_count
FROM judged
