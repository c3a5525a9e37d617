WITH wave_rows AS (
    SELECT * FROM listed JOIN run ON mig_load_num = wave WHERE subscriber_id IS NOT NULL
),
chosen AS (SELECT DISTINCT subscriber_id FROM wave_rows WHERE mig_status_flg = 'Y'),
staged AS (FROM chosen INTERSECT SELECT service_instance_id FROM $stage_services),
complete AS (
    FROM staged
    INTERSECT SELECT service_instance_id FROM $stage_service_attrs
    INTERSECT SELECT service_instance_id FROM $stage_service_points
),
passed AS (
    FROM complete
    EXCEPT SELECT subscriber_id FROM $error_report
    EXCEPT SELECT subscriber_id FROM $reconcile_detail
),
arrived AS (
    FROM passed
    INTERSECT SELECT record_id FROM acks JOIN run ON mig_load_num = wave
    WHERE target_table = 'services' AND mig_status_flg = 'S'
),
steps (place, step, subscribers) AS (
    SELECT 1::BIGINT, 'listed', count(DISTINCT subscriber_id) FROM wave_rows
    UNION ALL SELECT 2, 'selected', count(*) FROM chosen
    UNION ALL SELECT 3, 'staged', count(*) FROM staged
    UNION ALL SELECT 4, 'complete', count(*) FROM complete
    UNION ALL SELECT 5, 'valid', count(*) FROM passed
    UNION ALL SELECT 6, 'accepted', count(*) FROM arrived
)
SELECT *, coalesce(lag(subscribers) OVER (ORDER BY place) - subscribers, 0) AS lost FROM steps
