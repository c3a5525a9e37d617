WITH answers AS (
    SELECT DISTINCT l.mig_load_num, l.subscriber_id, a.record_id, a.mig_status_flg
    FROM listed l
    LEFT JOIN acks a
        ON a.record_id = l.subscriber_id AND a.mig_load_num = l.mig_load_num
       AND a.target_table = 'services'
)
SELECT mig_load_num, count(DISTINCT subscriber_id) AS listed, count(DISTINCT record_id) AS answered,
       count(DISTINCT record_id) FILTER (mig_status_flg = 'S') AS accepted,
       accepted / nullif(answered, 0) AS acceptance_rate,
       (SELECT count(DISTINCT record_id) FROM answers earlier
        WHERE earlier.mig_status_flg = 'S' AND earlier.mig_load_num <= answers.mig_load_num)
           AS accepted_so_far
FROM answers
GROUP BY mig_load_num
