SELECT *
FROM $staged_counts
JOIN (
    SELECT subscriber_id_surrogate AS subscriber_id, count(*) AS name_rows
    FROM $subscriber_crosswalk
    JOIN $sync_customer_names ON customer_id = customer_id_surrogate
    JOIN run ON mig_load_num = wave
    GROUP BY 1
) USING (subscriber_id)
WHERE least(service_rows, attr_rows, point_rows) > 0
  AND [service_rows, attr_rows, point_rows, name_rows] <> [1, 6, 1, 1]
