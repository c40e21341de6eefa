SELECT source, total_sales, total_sales = (SELECT coalesce(sum(total_sale), 0) FROM fact) AS matches_fact
FROM (
    SELECT 'fact_sales' AS source, CAST(coalesce(sum(total_sale), 0) AS DECIMAL(38,2)) AS total_sales FROM fact
    UNION ALL SELECT 'supplier_contribution', CAST(coalesce(sum(total_sale), 0) AS DECIMAL(38,2)) FROM named_fact
    UNION ALL SELECT 'seasonal_product_sales', CAST(coalesce(sum(f.total_sale), 0) AS DECIMAL(38,2))
        FROM fact f JOIN d_product p ON f.product_id = p.product_id
    UNION ALL SELECT 'store_quarterly_sales', CAST(coalesce(sum(f.total_sale), 0) AS DECIMAL(38,2))
        FROM fact f JOIN d_store s ON f.store_id = s.store_id
    UNION ALL SELECT 'revenue_rollup', CAST(coalesce(sum(total_sale), 0) AS DECIMAL(38,2)) FROM named_fact
    UNION ALL SELECT 'half_year_product_sales', CAST(coalesce(sum(f.total_sale), 0) AS DECIMAL(38,2))
        FROM fact f JOIN d_product p ON f.product_id = p.product_id
    UNION ALL SELECT 'half_year_split', CAST(coalesce(sum(f.total_sale), 0) AS DECIMAL(38,2))
        FROM fact f JOIN d_product p ON f.product_id = p.product_id
)
