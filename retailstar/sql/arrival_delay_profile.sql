SELECT delay_days, lines,
       sum(lines) OVER (ORDER BY delay_days ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(lines) OVER () AS cumulative_share
FROM (
    SELECT CAST(date_diff('day', order_date,
                CAST(try_strptime(regexp_extract(file_name, '^pos/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE))
                AS INTEGER) AS delay_days,
           CAST(count(*) AS BIGINT) AS lines
    FROM parsed
    GROUP BY 1
)
