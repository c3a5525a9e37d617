SELECT target_table, record_id, count(DISTINCT mig_load_num) AS waves_accepted,
       min(mig_load_num) AS first_wave, max(mig_load_num) AS last_wave
FROM acks
WHERE mig_status_flg = 'S' AND record_id IS NOT NULL
GROUP BY ALL
HAVING first_wave < last_wave
