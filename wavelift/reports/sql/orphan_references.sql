WITH pointers AS (
    SELECT 'products.parent_ident' AS reference_name, parent_ident AS pointer,
           EXISTS (FROM all_products t WHERE t.ident = s.parent_ident AND t.repo = s.repo) AS found
    FROM all_products s
    UNION ALL
    SELECT 'products.prod_num', prod_num, EXISTS (FROM specs t WHERE t.prod_num = s.prod_num)
    FROM all_products s
    UNION ALL
    SELECT 'product_attrs.prod_ident', prod_ident,
           EXISTS (FROM all_products t WHERE t.ident = s.prod_ident AND t.repo = s.repo)
    FROM all_attrs s
    UNION ALL
    SELECT 'product_roles.prod_ident', prod_ident, EXISTS (FROM installed WHERE ident = prod_ident)
    FROM roles
    UNION ALL
    SELECT 'product_roles.ref_party_ident', ref_party_ident,
           EXISTS (FROM account_rows WHERE integration_id = ref_party_ident)
    FROM roles
    UNION ALL
    SELECT 'order_items.busn_inter_ident', busn_inter_ident,
           EXISTS (FROM all_headers t WHERE t.ident = s.busn_inter_ident AND t.repo = s.repo)
    FROM all_items s
    UNION ALL
    SELECT 'order_items.prod_ident', prod_ident,
           EXISTS (FROM all_products t WHERE t.ident = s.prod_ident
                   AND t.repo = if(s.repo = 'capture', 'capture', 'installed'))
    FROM all_items s
    UNION ALL
    SELECT 'order_attrs.order_ident', order_ident,
           EXISTS (FROM all_headers WHERE ident = order_ident AND repo = 'fulfilment')
    FROM order_details
),
links(reference_name) AS (
    VALUES ('products.parent_ident'), ('products.prod_num'), ('product_attrs.prod_ident'),
           ('product_roles.prod_ident'), ('product_roles.ref_party_ident'),
           ('order_items.busn_inter_ident'), ('order_items.prod_ident'), ('order_attrs.order_ident')
)
SELECT reference_name, count(found) AS row_count, count(found) - count(pointer) AS null_rows,
       count(pointer) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT pointer) FILTER (NOT found) AS orphan_keys
FROM links LEFT JOIN pointers USING (reference_name)
GROUP BY 1
