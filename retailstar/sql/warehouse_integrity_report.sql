SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'products' AS table_name, 'primary_key' AS constraint_name,
        (SELECT coalesce(sum(n), 0) FROM (SELECT product_id k, count(*) n FROM products GROUP BY 1) WHERE k IS NULL OR n > 1) AS violations
    UNION ALL SELECT 'customers', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT customer_id k, count(*) n FROM customers GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'dim_product', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT product_id k, count(*) n FROM d_product GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'dim_customer', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT customer_id k, count(*) n FROM d_customer GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'dim_supplier', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT supplier_id k, count(*) n FROM d_supplier GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'dim_store', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT store_id k, count(*) n FROM d_store GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'dim_date', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT date_id k, count(*) n FROM d_date GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'fact_sales', 'primary_key',
        (SELECT coalesce(sum(n), 0) FROM (SELECT order_id k, count(*) n FROM fact GROUP BY 1) WHERE k IS NULL OR n > 1)
    UNION ALL SELECT 'fact_sales', 'fk_product',
        (SELECT count(*) FROM fact f WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM d_product))
    UNION ALL SELECT 'fact_sales', 'fk_customer',
        (SELECT count(*) FROM fact f WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM d_customer))
    UNION ALL SELECT 'fact_sales', 'fk_store',
        (SELECT count(*) FROM fact f WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM d_store))
    UNION ALL SELECT 'fact_sales', 'fk_supplier',
        (SELECT count(*) FROM fact f WHERE f.supplier_id IS NOT NULL AND f.supplier_id NOT IN (SELECT supplier_id FROM d_supplier))
)
