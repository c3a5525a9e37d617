SELECT DISTINCT ref_party_ident AS customer_id, ref_busn_ident AS customer_code,
       CASE left(accnt_type_cd, 3) WHEN 'B2B' THEN 'Business' WHEN 'B2C' THEN 'Residential' END
           AS account_type,
       (SELECT wave FROM run) AS mig_load_num
FROM roles
JOIN account_rows ON integration_id = ref_party_ident
WHERE prod_ident IN (SELECT prod_ident FROM $staged_products)
  AND prod_ident IN (SELECT prod_ident FROM $adding_orders)
  AND (NOT (FROM strictness) OR involve_role = 'customer')
