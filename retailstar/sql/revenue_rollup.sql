SELECT store_name, supplier_name, product_name, CAST(sum(total_sale) AS DECIMAL(38,2)) AS total_sales
FROM named_fact
GROUP BY ROLLUP (store_name, supplier_name, product_name)
HAVING count(*) > 0
