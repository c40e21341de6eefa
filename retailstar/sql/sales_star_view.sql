SELECT f.order_id, f.product_id, f.customer_id, f.store_id, f.supplier_id, f.quantity_ordered,
       f.total_sale, f.order_date, p.product_name, p.product_price, c.customer_name, c.gender,
       s.store_name, u.supplier_name, d.day_of_week, d.month AS month_name, d.year, d.quarter,
       d.weekday_weekend
FROM fact f
JOIN d_product p ON f.product_id = p.product_id
JOIN d_customer c ON f.customer_id = c.customer_id
JOIN d_store s ON f.store_id = s.store_id
JOIN d_supplier u ON f.supplier_id = u.supplier_id
JOIN d_date d ON f.order_date = d.order_date
