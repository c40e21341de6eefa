SELECT order_id, order_date, product_id, quantity_ordered, customer_id, time_id, file_name, line_no
FROM parsed
