WITH cells(table_name, column_name, value, known) AS (
    SELECT 'products', 'status', status, ['active', 'suspended', 'inactive'] FROM all_products
    UNION ALL SELECT 'products', 'prod_num', prod_num, ['SUBI000', 'SUB*'] FROM all_products
    UNION ALL SELECT 'products', 'repo', repo, ['installed', 'capture'] FROM all_products
    UNION ALL SELECT 'product_attrs', 'prod_spec_char_ident', prod_spec_char_ident,
        ['subscriber_id', 'installation_address', 'mmo_profile', 'oss_provisioning'] FROM all_attrs
    UNION ALL SELECT 'product_attrs', 'val', val, ['DSLA*', 'DSLV*'] FROM all_attrs
        WHERE prod_spec_char_ident = 'mmo_profile'
    UNION ALL SELECT 'product_attrs', 'repo', repo, ['installed', 'capture'] FROM all_attrs
    UNION ALL SELECT 'product_roles', 'involve_role', involve_role, ['customer', 'payer'] FROM roles
    UNION ALL SELECT 'product_specs', 'prod_num', prod_num, ['SUBI000'] FROM specs
    UNION ALL SELECT 'order_headers', 'inter_status', inter_status, ['completed', 'cancelled']
        FROM all_headers
    UNION ALL SELECT 'order_headers', 'obj_id', obj_id, ['CustomerProductOrder'] FROM all_headers
    UNION ALL SELECT 'order_headers', 'repo', repo, ['capture', 'fulfilment'] FROM all_headers
    UNION ALL SELECT 'order_items', 'inter_status', inter_status, ['completed', 'cancelled']
        FROM all_items
    UNION ALL SELECT 'order_items', 'actn', actn, ['add', 'modify', 'delete'] FROM all_items
    UNION ALL SELECT 'order_items', 'repo', repo, ['capture', 'fulfilment'] FROM all_items
    UNION ALL SELECT 'order_attrs', 'att_name', att_name, ['customerType'] FROM order_details
    UNION ALL SELECT 'order_attrs', 'att_val', att_val, ['B2B*', 'B2C*'] FROM order_details
        WHERE att_name = 'customerType'
    UNION ALL SELECT 'accounts', 'accnt_type_cd', accnt_type_cd, ['B2B*', 'B2C*'] FROM account_rows
    UNION ALL SELECT 'customer_names', 'account_type', account_type, ['Business', 'Residential']
        FROM all_names
    UNION ALL SELECT 'customer_names', 'repo', repo, ['local', 'remote'] FROM all_names
    UNION ALL SELECT 'load_acks', 'target_table', target_table,
        ['services', 'service_attrs', 'service_points', 'customers'] FROM acks
    UNION ALL SELECT 'load_acks', 'attr_name', attr_name, ['Medium', 'Service Provider',
        'Channel Owner', 'Technology Type', 'Service Model', 'Class of Service'] FROM acks
    UNION ALL SELECT 'load_acks', 'mig_status_flg', mig_status_flg, ['S', 'E'] FROM acks
    UNION ALL SELECT 'whitelist', 'mig_status_flg', mig_status_flg, ['Y', 'N'] FROM listed
    UNION ALL SELECT 'progress', flag, state, ['Y', 'N']
        FROM (UNPIVOT ledger ON COLUMNS('_flg$') INTO NAME flag VALUE state)
),
counted AS (
    SELECT *, regexp_replace(value, '^\s+|\s+\z', '', 'g') AS trimmed, count(*) AS row_count
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, value, row_count, coalesce(
    [code FOR code IN known IF lower(code) = lower(trimmed) AND code[-1] <> '*'][1],
    [code[:-2] || trimmed[len(code):] FOR code IN known
     IF code[-1] = '*' AND lower(trimmed) ^@ lower(code[:-2]) AND NOT value ^@ code[:-2]][1]
) AS meant
FROM counted
WHERE value <> meant
