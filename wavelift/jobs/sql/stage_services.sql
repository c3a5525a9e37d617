SELECT 'INTERNET_CHANNEL' AS name, subscriber_id AS service_instance_id,
       if(status = 'suspended', 'active', status) AS status, customer_id, prod_num AS product_code,
       description AS service_description, (SELECT wave FROM run) AS mig_load_num
FROM $staged_products
JOIN owners USING (prod_ident)
LEFT JOIN (SELECT prod_num, min(name) AS description FROM specs GROUP BY 1 HAVING count(*) = 1)
    USING (prod_num)
