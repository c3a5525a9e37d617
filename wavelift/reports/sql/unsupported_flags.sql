SELECT DISTINCT subscriber_id, flag_name, record_id
FROM $progress_flags
ANTI JOIN (FROM acks WHERE mig_status_flg = 'S') USING (target_table, record_id)
WHERE state = 'Y'
