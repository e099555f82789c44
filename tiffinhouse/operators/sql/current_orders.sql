-- A descending sort puts nulls last, so they count as the lowest value.
SELECT DISTINCT ON (order_id) * FROM raw_orders
WHERE order_id IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
