SELECT t.file_name, t.line_no, t.order_id, t.order_date, coalesce(t.time_id, g.gen_id) AS time_id
FROM parsed t
LEFT JOIN (
    SELECT order_date, CAST(row_number() OVER (ORDER BY file_name, line_no) + 1 AS INTEGER) AS gen_id
    FROM (
        SELECT order_date, file_name, line_no,
            row_number() OVER (PARTITION BY order_date ORDER BY file_name, line_no) AS rn
        FROM parsed WHERE time_id IS NULL
    ) WHERE rn = 1
) g ON t.order_date = g.order_date
