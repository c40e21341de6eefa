SELECT store_id, store_name, quarter, total_sales,
    CASE WHEN prev_c IS NULL OR prev_c = 0 THEN NULL
         ELSE CAST(
            (sign((cur_c - prev_c) * 100000000) * sign(prev_c)
             * ((2 * abs((cur_c - prev_c) * 100000000) + abs(prev_c)) // (2 * abs(prev_c)))) / 1000000.0
            AS DECIMAL(38,6))
    END AS growth_rate
FROM (
    SELECT q.*, s.store_name,
        CAST(total_sales * 100 AS HUGEINT) AS cur_c,
        CAST(lag(total_sales) OVER (PARTITION BY q.store_id ORDER BY quarter) * 100 AS HUGEINT) AS prev_c
    FROM (
        SELECT store_id, CAST(quarter(order_date) AS INTEGER) AS quarter,
               CAST(sum(total_sale) AS DECIMAL(38,2)) AS total_sales
        FROM fact WHERE year(order_date) = 2019
        GROUP BY 1, 2
    ) q JOIN d_store s ON q.store_id = s.store_id
)
