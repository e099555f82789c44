SELECT order_id, sales_amount,
       ifnull(subtotal, 0) - ifnull(discount, 0) + ifnull(delivery_fee, 0) + ifnull(gst, 0) AS expected_amount,
       sales_amount - expected_amount AS difference
FROM (${current_orders})
WHERE difference IS DISTINCT FROM 0
