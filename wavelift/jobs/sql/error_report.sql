SELECT DISTINCT *, (SELECT wave FROM run) AS mig_wave
FROM (
    SELECT service_instance_id AS subscriber_id, 'services' AS table_name,
           concat(if(status IS NULL, 'status, ', ''), if(customer_id IS NULL, 'customer_id, ', ''))
               AS failed_columns
    FROM $stage_services
    WHERE status IS NULL OR customer_id IS NULL
    UNION ALL
    SELECT service_instance_id, 'service_attrs', 'Technology Type, '
    FROM $stage_service_attrs
    WHERE name = 'Technology Type' AND value IS NULL
    UNION ALL
    SELECT service_instance_id, 'service_points', 'service_point_id, access_number, '
    FROM $stage_service_points
    WHERE coalesce(service_point_id, 'CZ-') = 'CZ-'
    UNION ALL
    SELECT subscriber_id, 'customer_names', failed_columns FROM $check_customer_names
)
