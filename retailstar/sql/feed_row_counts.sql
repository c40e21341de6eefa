SELECT feed, outcome, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'products' AS feed, coalesce(reason, 'accepted') AS outcome FROM product_validated
    UNION ALL
    SELECT 'customers',
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN row_number() OVER (PARTITION BY customer_id, reason IS NULL ORDER BY file_name, line_no) = 1
             THEN 'accepted' ELSE 'superseded' END
    FROM customer_validated
    UNION ALL
    SELECT 'transactions', coalesce(reason, 'accepted') FROM tx_validated
)
GROUP BY feed, outcome
