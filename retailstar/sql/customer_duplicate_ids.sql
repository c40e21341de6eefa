SELECT a.customer_id, a.row_count, a.version_count, k.customer_name AS kept_name, k.gender AS kept_gender
FROM (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT (customer_name, gender)) AS BIGINT) AS version_count
    FROM customer_accepted GROUP BY customer_id HAVING count(*) >= 2
) a
JOIN customers k ON a.customer_id = k.customer_id
