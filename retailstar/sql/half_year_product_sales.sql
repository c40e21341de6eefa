SELECT p.product_name,
    CAST(sum(CASE WHEN month(f.order_date) <= 6 THEN f.total_sale ELSE 0 END) AS DECIMAL(38,2)) AS h1_revenue,
    CAST(sum(CASE WHEN month(f.order_date) > 6 THEN f.total_sale ELSE 0 END) AS DECIMAL(38,2)) AS h2_revenue,
    CAST(sum(CASE WHEN month(f.order_date) <= 6 THEN f.quantity_ordered ELSE 0 END) AS BIGINT) AS h1_quantity,
    CAST(sum(CASE WHEN month(f.order_date) > 6 THEN f.quantity_ordered ELSE 0 END) AS BIGINT) AS h2_quantity,
    CAST(sum(f.total_sale) AS DECIMAL(38,2)) AS yearly_revenue,
    CAST(sum(f.quantity_ordered) AS BIGINT) AS yearly_quantity
FROM fact f JOIN d_product p ON f.product_id = p.product_id
GROUP BY 1
