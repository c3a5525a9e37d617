SELECT service_point_id, count(DISTINCT service_instance_id) AS subscribers,
       count(*) AS staged_rows, min(service_instance_id) AS first_subscriber,
       max(service_instance_id) AS last_subscriber
FROM $stage_service_points
WHERE service_point_id <> 'CZ-'
GROUP BY 1
HAVING subscribers > 1
