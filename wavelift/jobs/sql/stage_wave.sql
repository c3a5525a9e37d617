SELECT table_name, record_id, count(*) AS row_count
FROM (
    SELECT 'services' AS table_name, service_instance_id AS record_id FROM $stage_services
    UNION ALL SELECT 'service_attrs', service_instance_id FROM $stage_service_attrs
    UNION ALL SELECT 'service_points', service_instance_id FROM $stage_service_points
    UNION ALL SELECT 'customers', customer_id FROM $stage_customers
)
GROUP BY ALL
