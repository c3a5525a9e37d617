SELECT subscriber_id, flag_name, min(mig_load_num) AS first_wave
FROM $progress_flags
JOIN acks USING (target_table, record_id)
JOIN run ON mig_load_num < wave
WHERE mig_status_flg = 'S' AND state IS DISTINCT FROM 'Y'
GROUP BY ALL
