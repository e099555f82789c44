WITH objects AS (
    SELECT 'city_revenue' AS extract_name, to_json(mart) AS object FROM (${mart_city_revenue}) AS mart
    UNION ALL
    SELECT 'delivery_sla', to_json(mart) FROM (${mart_delivery_sla}) AS mart
    UNION ALL
    SELECT 'restaurant_performance', to_json(best)
    FROM (SELECT * EXCLUDE (revenue_rank) FROM (${top_restaurants})) AS best
    UNION ALL
    SELECT 'summary_stats', to_json(counts) FROM (${summary_stats}) AS counts
), fields AS (
    SELECT extract_name, field_name, json_type(object, field_name) AS kind, object ->> field_name AS text
    FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM objects)
)
SELECT extract_name, field_name, count(*) AS objects, count(*) FILTER (kind = 'NULL') AS null_values,
       CAST(sum(TRY_CAST(text AS DECIMAL(25, 6))) FILTER (kind <> 'VARCHAR') AS DOUBLE) AS number_sum,
       min(text) FILTER (kind = 'VARCHAR') AS min_text, max(text) FILTER (kind = 'VARCHAR') AS max_text
FROM fields
GROUP BY ALL
