SELECT e.order_id, CAST(count(*) AS BIGINT) AS matched_lines, CAST(count(*) - 1 AS BIGINT) AS ignored_lines,
       CAST(sum(e.total_sale) - any_value(f.total_sale) AS DECIMAL(38,2)) AS ignored_revenue
FROM enriched e JOIN fact f ON e.order_id = f.order_id
GROUP BY e.order_id HAVING count(*) > 1
