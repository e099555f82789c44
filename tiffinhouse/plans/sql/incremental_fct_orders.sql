WITH versions AS (
    SELECT * FROM (${order_versions}) WHERE order_id IS NOT NULL
), taken AS (
    SELECT * FROM versions
    WHERE loaded_at < '2026-01-01'
       OR order_timestamp > (
           SELECT coalesce(max(seen.order_timestamp), TIMESTAMP '1900-01-01')
           FROM versions AS seen
           WHERE seen.loaded_at < '2026-01-01'
       ) AND (loaded_at < '2026-04-01' OR order_timestamp > (
           SELECT coalesce(max(seen.order_timestamp), TIMESTAMP '1900-01-01')
           FROM versions AS seen
           WHERE seen.loaded_at < '2026-04-01'
       ))
)
SELECT * EXCLUDE (loaded_at)
FROM (SELECT DISTINCT ON (order_id) * FROM taken ORDER BY order_timestamp DESC, loaded_at DESC, COLUMNS(*) DESC)
