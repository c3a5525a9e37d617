FROM (
    SELECT 'products' AS table_name, repo, ident AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS versions
    FROM all_products t GROUP BY ALL
    UNION ALL
    SELECT 'order_headers', repo, ident, count(*), count(DISTINCT t) FROM all_headers t GROUP BY ALL
    UNION ALL
    SELECT 'order_items', repo, ident, count(*), count(DISTINCT t) FROM all_items t GROUP BY ALL
    UNION ALL
    SELECT 'accounts', NULL, integration_id, count(*), count(DISTINCT t)
    FROM account_rows t GROUP BY ALL
    UNION ALL
    SELECT 'product_specs', NULL, prod_num, count(*), count(DISTINCT t) FROM specs t GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
