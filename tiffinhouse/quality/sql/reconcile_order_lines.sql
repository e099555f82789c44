WITH compared AS (
    SELECT order_id, any_value(header.order_id) IS NOT NULL AS has_order,
           items_count, count(order_item_id) AS line_count,
           sales_qty, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS line_qty,
           subtotal, CAST(coalesce(sum(line_amount), 0) AS BIGINT) AS line_total
    FROM (${current_orders}) AS header
    FULL JOIN (${current_lines}) AS line USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, items_count, sales_qty, subtotal
)
SELECT order_id,
       CASE WHEN NOT has_order THEN 'no_order'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN items_count IS DISTINCT FROM line_count THEN 'count'
            WHEN sales_qty IS DISTINCT FROM line_qty THEN 'quantity'
            WHEN subtotal IS DISTINCT FROM line_total THEN 'amount' END AS problem,
       items_count, line_count, sales_qty, line_qty, subtotal, line_total
FROM compared
WHERE problem IS NOT NULL
