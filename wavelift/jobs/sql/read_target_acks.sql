SELECT target_table, record_id, count(*) AS accepted_rows, min(created) AS first_accepted,
       max(created) AS last_accepted
FROM acks JOIN run ON mig_load_num = wave
WHERE mig_status_flg = 'S' AND record_id IS NOT NULL
GROUP BY ALL
