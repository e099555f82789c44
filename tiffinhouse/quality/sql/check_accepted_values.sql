SELECT order_status AS value_field, count(*) AS n_records
FROM raw_orders
WHERE order_status NOT IN ('Delivered', 'Cancelled', 'Refunded')
GROUP BY ALL
