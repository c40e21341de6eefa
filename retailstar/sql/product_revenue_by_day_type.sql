SELECT strftime(f.order_date, '%Y-%m') AS month,
       CASE WHEN isodow(f.order_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       p.product_name, CAST(sum(f.total_sale) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN d_product p ON f.product_id = p.product_id
WHERE year(f.order_date) = 2019
GROUP BY 1, 2, 3
