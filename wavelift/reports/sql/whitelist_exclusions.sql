WITH chosen AS (
    SELECT DISTINCT subscriber_id, mig_load_num, mig_load_num = wave AS own_wave
    FROM listed, run
    WHERE mig_status_flg = 'Y' AND subscriber_id IS NOT NULL
)
SELECT subscriber_id, mig_load_num, 'retired' AS rule FROM chosen WHERE own_wave
UNION ALL
SELECT subscriber_id, mig_load_num, 'multi_dsl' FROM chosen JOIN $multi_dsl_subscribers USING (subscriber_id)
UNION ALL
SELECT subscriber_id, mig_load_num, 'migrated' FROM chosen JOIN $moved_subscribers USING (subscriber_id)
UNION ALL
SELECT subscriber_id, mig_load_num, 'open_header'
FROM chosen JOIN $open_order_subscribers USING (subscriber_id)
WHERE own_wave AND open_header
