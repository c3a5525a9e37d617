WITH judged AS (
    SELECT listed.*,
           coalesce(mig_load_num = wave AND subscriber_id IN (SELECT subscriber_id FROM $error_report),
                    false) AS faulty
    FROM listed, run
)
SELECT * EXCLUDE (faulty) REPLACE (if(faulty, 'N', mig_status_flg) AS mig_status_flg),
       coalesce(faulty AND judged.mig_status_flg = 'Y', false) AS quarantined
FROM judged
