SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY affected DESC, customer_id) AS place,
       customer_id, affected AS affected_subscribers
FROM (
    SELECT table_name, customer_id, count(DISTINCT subscriber_id) AS affected
    FROM $error_report
    JOIN $stage_services ON service_instance_id = subscriber_id
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
