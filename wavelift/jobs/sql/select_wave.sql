WITH all_rows AS (
    SELECT listed.* REPLACE (if(mig_load_num = wave, 'N', mig_status_flg) AS mig_status_flg)
    FROM listed, run
    UNION ALL BY NAME
    SELECT *, (SELECT run_time FROM run) AS created FROM $whitelist_candidates
)
SELECT all_rows.* REPLACE (
    CASE
        WHEN subscriber_id IN (SELECT subscriber_id FROM $multi_dsl_subscribers) THEN 'N'
        WHEN subscriber_id IN $moved_subscribers THEN 'N'
        WHEN mig_load_num = wave
         AND subscriber_id IN (SELECT subscriber_id FROM $captured_links WHERE open_header) THEN 'N'
        ELSE mig_status_flg
    END AS mig_status_flg
)
FROM all_rows, run
