SELECT order_id, customer_name, product_name, product_price, total_sale FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM enriched
) WHERE rn = 1
