WITH pairs AS (
    SELECT *, greatest(line_loaded_at, order_loaded_at) AS seen_at
    FROM (${line_versions})
    WHERE order_item_id IS NOT NULL
), first_run AS (
    SELECT * FROM pairs WHERE seen_at < '2026-01-01'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM pairs
    WHERE seen_at < '2026-04-01' AND order_ts > ifnull((SELECT max(order_ts) FROM first_run), TIMESTAMP '1900-01-01')
), third_run AS (
    SELECT * FROM second_run
    UNION ALL
    SELECT * FROM pairs WHERE order_ts > ifnull((SELECT max(order_ts) FROM second_run), TIMESTAMP '1900-01-01')
)
SELECT * EXCLUDE (line_loaded_at, order_loaded_at, seen_at)
FROM (SELECT DISTINCT ON (order_item_id) * FROM third_run ORDER BY order_ts DESC, line_loaded_at DESC, COLUMNS(*) DESC)
