SELECT subscriber_id, count(DISTINCT l.mig_load_num) AS waves_listed,
       min(l.mig_load_num) AS first_wave, max(l.mig_load_num) AS last_wave,
       count(DISTINCT a.mig_load_num) AS waves_rejected
FROM listed l
LEFT JOIN acks a
    ON a.record_id = subscriber_id AND a.target_table = 'services' AND a.mig_status_flg = 'E'
WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN $moved_subscribers
GROUP BY 1
HAVING waves_listed >= 3
