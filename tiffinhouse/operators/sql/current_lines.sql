SELECT DISTINCT ON (order_item_id) * FROM raw_order_items
WHERE order_item_id IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
