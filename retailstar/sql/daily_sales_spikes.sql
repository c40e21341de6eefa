SELECT product_id, order_date, daily_sales,
    CAST((sign(total_c) * ((2 * abs(total_c * 10000) + days) // (2 * days))) / 1000000.0 AS DECIMAL(38,6))
        AS avg_daily_sales,
    CASE WHEN daily_c * days > 2 * total_c THEN 'Spike' ELSE 'Normal' END AS sales_flag
FROM (
    SELECT d.*,
        CAST(daily_sales * 100 AS HUGEINT) AS daily_c,
        CAST(sum(daily_sales) OVER (PARTITION BY product_id) * 100 AS HUGEINT) AS total_c,
        CAST(count(*) OVER (PARTITION BY product_id) AS HUGEINT) AS days
    FROM (
        SELECT product_id, order_date, CAST(sum(total_sale) AS DECIMAL(38,2)) AS daily_sales
        FROM fact GROUP BY 1, 2
    ) d
)
