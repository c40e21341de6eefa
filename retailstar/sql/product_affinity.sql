SELECT p1.product_name AS product_1, p2.product_name AS product_2, CAST(count(*) AS BIGINT) AS purchase_count
FROM basket a
JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN d_product p1 ON a.product_id = p1.product_id
JOIN d_product p2 ON b.product_id = p2.product_id
GROUP BY 1, 2
ORDER BY purchase_count DESC, product_1, product_2
LIMIT 5
