SELECT store_id, supplier_id, year, month, total_revenue, prev_month_revenue,
    CASE WHEN prev_c IS NULL OR prev_c = 0 THEN NULL
         ELSE CAST(
            (sign((cur_c - prev_c) * 10000) * sign(prev_c)
             * ((2 * abs((cur_c - prev_c) * 10000) + abs(prev_c)) // (2 * abs(prev_c)))) / 100.0
            AS DECIMAL(38,2))
    END AS revenue_volatility_percentage
FROM (
    SELECT m.*,
        lag(total_revenue) OVER w AS prev_month_revenue,
        CAST(total_revenue * 100 AS HUGEINT) AS cur_c,
        CAST(lag(total_revenue) OVER w * 100 AS HUGEINT) AS prev_c
    FROM (
        SELECT store_id, supplier_id, CAST(year(order_date) AS INTEGER) AS year,
               CAST(month(order_date) AS INTEGER) AS month,
               CAST(sum(total_sale) AS DECIMAL(38,2)) AS total_revenue
        FROM fact GROUP BY 1, 2, 3, 4
    ) m
    WINDOW w AS (PARTITION BY store_id, supplier_id ORDER BY year, month)
)
