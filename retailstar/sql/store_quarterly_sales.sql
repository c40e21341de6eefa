SELECT s.store_name, CAST(quarter(f.order_date) AS INTEGER) AS quarter,
       CAST(sum(f.total_sale) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN d_store s ON f.store_id = s.store_id
GROUP BY 1, 2
