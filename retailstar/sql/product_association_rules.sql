,
items AS (SELECT DISTINCT order_id, product_id FROM basket),
nb AS (SELECT count(DISTINCT order_id) AS b FROM items),
singles AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS pair_count
    FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.a AS antecedent, p.b AS consequent, CAST(p.pair_count AS BIGINT) AS pair_count,
       p.pair_count / nb.b AS support,
       p.pair_count / sa.n AS confidence,
       (p.pair_count / sa.n) * nb.b / sb.n AS lift
FROM pairs p
JOIN singles sa ON p.a = sa.product_id
JOIN singles sb ON p.b = sb.product_id
CROSS JOIN nb
