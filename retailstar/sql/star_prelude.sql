WITH
product_checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN round(try_cast(price_text AS DECIMAL(38,18)), 2) END AS price_value
    FROM (
        SELECT *,
            regexp_replace(replace(product_price, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text
        FROM product_feed
    )
),
product_validated AS (
    SELECT product_id, product_name, supplier_id, supplier_name, store_id, store_name, price_value,
        CASE WHEN product_id IS NULL OR product_name IS NULL OR product_price IS NULL
                  OR supplier_id IS NULL OR supplier_name IS NULL OR store_id IS NULL OR store_name IS NULL
                 THEN 'missing_columns'
             WHEN price_value IS NULL OR abs(price_value) > 99999999.99 THEN 'bad_number'
        END AS reason
    FROM product_checked
),
products AS (
    SELECT product_id, product_name, CAST(price_value AS DECIMAL(10,2)) AS product_price,
           supplier_id, supplier_name, store_id, store_name
    FROM product_validated WHERE reason IS NULL
),
customer_validated AS (
    SELECT customer_id, customer_name, file_name, line_no,
        CASE WHEN length(g) > 1 THEN upper(substr(g, 1, 1)) ELSE g END AS gender,
        CASE WHEN customer_id IS NULL OR customer_name IS NULL OR raw_gender IS NULL OR raw_gender = ''
             THEN 'missing_columns' END AS reason
    FROM (
        SELECT customer_id, customer_name, file_name, line_no, gender AS raw_gender,
            regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g
        FROM customer_feed
    )
),
customer_accepted AS (
    SELECT customer_id, customer_name, gender, file_name, line_no
    FROM customer_validated WHERE reason IS NULL
),
customers AS (
    SELECT customer_id, customer_name, gender FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) AS rn
        FROM customer_accepted
    ) WHERE rn = 1
),
tx_checked AS (
    SELECT order_id, product_id, customer_id, time_id, file_name, line_no,
        order_date AS raw_date, quantity_ordered AS raw_qty,
        CASE WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN try_cast(qt AS INTEGER) END AS qty,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS odate
    FROM (
        SELECT *,
            regexp_replace(quantity_ordered, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS qt,
            split_part(order_date, ' ', 1) AS dt
        FROM transaction_feed
    )
),
tx_validated AS (
    SELECT *,
        CASE WHEN order_id IS NULL OR raw_date IS NULL OR product_id IS NULL
                  OR raw_qty IS NULL OR customer_id IS NULL THEN 'missing_columns'
             WHEN qty IS NULL THEN 'bad_number'
             WHEN odate IS NULL THEN 'bad_date'
        END AS reason
    FROM tx_checked
),
parsed AS (
    SELECT order_id, odate AS order_date, product_id, qty AS quantity_ordered, customer_id,
           time_id, file_name, line_no
    FROM tx_validated WHERE reason IS NULL
),
enriched AS (
    SELECT t.order_id, t.order_date, t.product_id, t.quantity_ordered, t.customer_id,
           t.file_name, t.line_no,
           p.product_name, p.product_price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
           c.customer_name, c.gender,
           CAST(p.product_price * t.quantity_ordered AS DECIMAL(20,2)) AS total_sale
    FROM parsed t
    JOIN products p ON t.product_id = p.product_id
    JOIN customers c ON t.customer_id = c.customer_id
),
fact AS (
    SELECT order_id, product_id, customer_id, store_id, supplier_id, quantity_ordered, total_sale, order_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn
        FROM enriched
    ) WHERE rn = 1
),
basket AS (
    SELECT order_id, product_id, customer_id, store_id, supplier_id, quantity_ordered, total_sale, order_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY file_name, line_no) AS rn
        FROM enriched
    ) WHERE rn = 1
),
d_product AS (
    SELECT DISTINCT product_id, product_name, product_price FROM enriched
),
d_customer AS (
    SELECT DISTINCT customer_id, customer_name, gender FROM enriched
),
d_store AS (
    SELECT store_id, store_name FROM (
        SELECT store_id, store_name,
            row_number() OVER (PARTITION BY store_id ORDER BY file_name, line_no) AS rn
        FROM enriched
    ) WHERE rn = 1
),
d_supplier AS (
    SELECT supplier_id, supplier_name FROM (
        SELECT supplier_id, supplier_name,
            row_number() OVER (PARTITION BY supplier_id ORDER BY file_name, line_no) AS rn
        FROM enriched
    ) WHERE rn = 1
),
d_date AS (
    SELECT
        CAST(xor(CAST(year(order_date) AS INTEGER) & -2048,
                 CAST(year(order_date) * 2048 + month(order_date) * 64 + day(order_date) AS INTEGER)) AS INTEGER) AS date_id,
        order_date,
        upper(dayname(order_date)) AS day_of_week,
        upper(monthname(order_date)) AS month,
        CAST(year(order_date) AS INTEGER) AS year,
        CAST(quarter(order_date) AS INTEGER) AS quarter,
        CASE WHEN isodow(order_date) >= 6 THEN 0 ELSE 1 END AS weekday_weekend
    FROM (SELECT DISTINCT order_date FROM parsed)
),
named_fact AS (
    SELECT f.*, p.product_name, s.store_name, u.supplier_name
    FROM fact f
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_store s ON f.store_id = s.store_id
    JOIN d_supplier u ON f.supplier_id = u.supplier_id
)
