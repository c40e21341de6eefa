,
buyers AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
           CAST(sum(total_sale) AS DECIMAL(38,2)) AS total_spent
    FROM fact GROUP BY customer_id
)
SELECT *,
    CAST(1 + (5 * (rank() OVER (ORDER BY last_order_date) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY order_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY total_spent) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
