WITH held AS MATERIALIZED $failed_subscribers,
fresh_names AS MATERIALIZED (SELECT * EXCLUDE (action) FROM $upsert_customer_names),
failing AS MATERIALIZED (
    WITH local_names AS (FROM fresh_names), remote_names AS (FROM fresh_names WHERE false)
    FROM $failed_subscribers
),
owned AS MATERIALIZED (
    SELECT customer_id, service_instance_id IN (FROM held) AS was_held,
           service_instance_id IN (FROM failing) AS fails
    FROM $stage_services
    WHERE customer_id IS NOT NULL
)
SELECT *,
       if(table_name = 'customers',
          record_id IN (SELECT customer_id FROM owned WHERE was_held AND NOT fails),
          record_id NOT IN (FROM failing)) AS released
FROM $stage_wave
WHERE if(table_name = 'customers',
         record_id NOT IN (SELECT customer_id FROM owned WHERE NOT was_held),
         record_id IN (FROM held))
