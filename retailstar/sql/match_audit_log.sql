SELECT order_id, order_date, product_id, quantity_ordered, customer_id, total_sale, file_name, line_no
FROM enriched
