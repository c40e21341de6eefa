SELECT t.file_name, t.line_no, t.order_id, t.product_id, t.customer_id,
    CASE WHEN p.product_id IS NULL AND c.customer_id IS NULL THEN 'missing_both'
         WHEN p.product_id IS NULL THEN 'missing_product'
         ELSE 'missing_customer' END AS reason
FROM parsed t
LEFT JOIN products p ON t.product_id = p.product_id
LEFT JOIN customers c ON t.customer_id = c.customer_id
WHERE p.product_id IS NULL OR c.customer_id IS NULL
