SELECT customer_id,
       CASE left(accnt_type_cd, 3) WHEN 'B2B' THEN 'Business' WHEN 'B2C' THEN 'Residential'
           ELSE 'unknown' END AS account_type,
       CASE
           WHEN order_ident IS NULL THEN 'absent'
           WHEN att_val LIKE 'B2B%' THEN 'Business'
           WHEN att_val LIKE 'B2C%' THEN 'Residential'
           ELSE 'unknown'
       END AS order_type,
       count(DISTINCT order_id) AS order_count
FROM owners
JOIN $adding_orders USING (prod_ident)
JOIN account_rows ON integration_id = customer_id
LEFT JOIN order_details ON order_ident = order_id AND att_name = 'customerType'
WHERE account_type <> order_type
GROUP BY ALL
