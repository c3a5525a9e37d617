WITH answers AS (
    SELECT target_table AS table_name, record_id,
           count(*) FILTER (mig_status_flg = 'S') AS accepted,
           count(*) FILTER (mig_status_flg = 'E') AS rejected
    FROM acks JOIN run ON mig_load_num = wave
    WHERE record_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, record_id, coalesce(row_count, 0) AS staged_rows,
       coalesce(accepted, 0) AS accepted_rows, coalesce(rejected, 0) AS rejected_rows,
       CASE
           WHEN row_count IS NULL THEN 'unexpected'
           WHEN accepted IS NULL THEN 'unanswered'
           WHEN accepted > 0 AND rejected > 0 THEN 'mixed'
           WHEN accepted > 0 THEN 'accepted'
           WHEN rejected > 0 THEN 'rejected'
           ELSE 'pending'
       END AS outcome
FROM $stage_wave
FULL JOIN answers USING (table_name, record_id)
