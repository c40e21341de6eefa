SELECT output_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'products' AS output_name, (SELECT count(*) FROM products) AS row_count
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
    UNION ALL SELECT 'rejects',
        (SELECT count(*) FROM product_validated WHERE reason IS NOT NULL)
        + (SELECT count(*) FROM customer_validated WHERE reason IS NOT NULL)
        + (SELECT count(*) FROM tx_validated WHERE reason IS NOT NULL)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM d_product)
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM d_customer)
    UNION ALL SELECT 'dim_store', (SELECT count(*) FROM d_store)
    UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM d_supplier)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM d_date)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact)
    UNION ALL SELECT 'top_products_by_day_type', (SELECT least(count(*), 5) FROM (
        SELECT DISTINCT strftime(f.order_date, '%Y-%m'), isodow(f.order_date) >= 6, p.product_name
        FROM fact f JOIN d_product p ON f.product_id = p.product_id WHERE year(f.order_date) = 2019))
    UNION ALL SELECT 'store_quarterly_growth', (SELECT count(*) FROM (
        SELECT DISTINCT store_id, quarter(order_date) FROM fact WHERE year(order_date) = 2019))
    UNION ALL SELECT 'supplier_contribution', (SELECT count(*) FROM (
        SELECT DISTINCT store_name, supplier_name, product_name FROM named_fact))
    UNION ALL SELECT 'seasonal_product_sales', (SELECT count(*) FROM (
        SELECT DISTINCT p.product_name,
            CASE WHEN month(f.order_date) IN (12, 1, 2) THEN 1 WHEN month(f.order_date) IN (3, 4, 5) THEN 2
                 WHEN month(f.order_date) IN (6, 7, 8) THEN 3 ELSE 4 END
        FROM fact f JOIN d_product p ON f.product_id = p.product_id))
    UNION ALL SELECT 'monthly_revenue_volatility', (SELECT count(*) FROM (
        SELECT DISTINCT store_id, supplier_id, year(order_date), month(order_date) FROM fact))
    UNION ALL SELECT 'product_affinity', (SELECT least(count(*), 5) FROM (
        SELECT DISTINCT p1.product_name, p2.product_name
        FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
        JOIN d_product p1 ON a.product_id = p1.product_id JOIN d_product p2 ON b.product_id = p2.product_id))
    UNION ALL SELECT 'revenue_rollup', (SELECT count(*) FROM (
        SELECT store_name, supplier_name, product_name FROM named_fact
        GROUP BY ROLLUP (store_name, supplier_name, product_name) HAVING count(*) > 0))
    UNION ALL SELECT 'half_year_product_sales', (SELECT count(DISTINCT p.product_name)
        FROM fact f JOIN d_product p ON f.product_id = p.product_id)
    UNION ALL SELECT 'daily_sales_spikes', (SELECT count(*) FROM (SELECT DISTINCT product_id, order_date FROM fact))
    UNION ALL SELECT 'store_quarterly_sales', (SELECT count(*) FROM (
        SELECT DISTINCT s.store_name, quarter(f.order_date) FROM fact f JOIN d_store s ON f.store_id = s.store_id))
)
