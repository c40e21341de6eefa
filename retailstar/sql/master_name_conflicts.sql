SELECT kind, entity_id, names FROM (
    SELECT 'supplier' AS kind, supplier_id AS entity_id, list_sort(list(DISTINCT supplier_name)) AS names
    FROM products GROUP BY supplier_id
    UNION ALL
    SELECT 'store', store_id, list_sort(list(DISTINCT store_name))
    FROM products GROUP BY store_id
) WHERE len(names) > 1
