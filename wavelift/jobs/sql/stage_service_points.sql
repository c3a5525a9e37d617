SELECT subscriber_id AS service_instance_id, point AS service_point_id,
       'Rented Metallic' AS service_type, point AS access_number,
       (SELECT wave FROM run) AS mig_load_num
FROM $staged_products
JOIN owners USING (prod_ident)
JOIN $adding_orders USING (prod_ident)
LEFT JOIN (
    SELECT prod_ident, concat('CZ-', min(val)) AS point
    FROM installed_attrs
    WHERE attr = 'installation_address'
    GROUP BY 1
    HAVING count(*) = 1
) USING (prod_ident)
