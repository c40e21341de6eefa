SELECT p.product_name,
    CASE WHEN month(f.order_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(f.order_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(f.order_date) IN (6, 7, 8) THEN 'Summer'
         ELSE 'Fall' END AS season,
    CAST(sum(f.total_sale) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN d_product p ON f.product_id = p.product_id
GROUP BY 1, 2
