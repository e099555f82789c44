SELECT r_id AS restaurant_id, count(*) AS lines, count(*) FILTER (prices IS NULL) AS off_menu_lines,
       count(*) FILTER (price < list_min(prices)) AS underpriced_lines,
       count(*) FILTER (price > list_max(prices)) AS overpriced_lines,
       CAST(coalesce(sum(greatest(price - list_max(prices), 0) * quantity), 0) AS BIGINT) AS overcharge
FROM raw_order_items
LEFT JOIN (SELECT r_id, f_id, list(price) AS prices FROM raw_menu GROUP BY ALL) USING (r_id, f_id)
WHERE r_id IS NOT NULL AND f_id IS NOT NULL
GROUP BY r_id
