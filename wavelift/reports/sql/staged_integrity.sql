WITH services AS $stage_services, customers AS $stage_customers
SELECT 'service_without_customer' AS problem, customer_id, service_instance_id AS subscriber_id
FROM services ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION
SELECT 'customer_without_service', customer_id, NULL
FROM customers ANTI JOIN services USING (customer_id)
UNION
SELECT 'customer_without_name', customer_id, NULL
FROM customers ANTI JOIN $sync_customer_names USING (customer_id, mig_load_num)
UNION
SELECT 'customer_repeated', customer_id, NULL FROM customers GROUP BY ALL HAVING count(*) > 1
