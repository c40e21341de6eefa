SELECT 'products' AS feed, reason, product_id AS record_key,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM product_validated WHERE reason IS NOT NULL
UNION ALL
SELECT 'customers', reason, customer_id, file_name, line_no
FROM customer_validated WHERE reason IS NOT NULL
UNION ALL
SELECT 'transactions', reason, order_id, file_name, line_no
FROM tx_validated WHERE reason IS NOT NULL
