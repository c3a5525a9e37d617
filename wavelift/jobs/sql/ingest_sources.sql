WITH all_rows AS (
    SELECT 'products' AS table_name, to_json(t) AS fields FROM products t
    UNION ALL SELECT 'product_attrs', to_json(t) FROM product_attrs t
    UNION ALL SELECT 'product_roles', to_json(t) FROM product_roles t
    UNION ALL SELECT 'product_specs', to_json(t) FROM product_specs t
    UNION ALL SELECT 'order_headers', to_json(t) FROM order_headers t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_attrs', to_json(t) FROM order_attrs t
    UNION ALL SELECT 'accounts', to_json(t) FROM accounts t
    UNION ALL SELECT 'customer_names', to_json(t) FROM customer_names t
    UNION ALL SELECT 'load_acks', to_json(t) FROM load_acks t
    UNION ALL SELECT 'whitelist', to_json(t) FROM whitelist t
    UNION ALL SELECT 'progress', to_json(t) FROM progress t
),
cells AS (SELECT *, unnest(json_keys(fields)) AS column_name FROM all_rows),
declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN (
        'products', 'product_attrs', 'product_roles', 'product_specs', 'order_headers',
        'order_items', 'order_attrs', 'accounts', 'customer_names', 'load_acks', 'whitelist',
        'progress'
    )
)
SELECT table_name, column_name, count(fields) AS row_count,
       count(fields) FILTER ((fields ->> column_name) = '') AS emptied_count,
       count(fields) FILTER (coalesce(fields ->> column_name, '') = '') AS null_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
