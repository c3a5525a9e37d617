WITH outcome AS MATERIALIZED $wave_outcome,
next_run AS (SELECT wave + 1 AS wave, run_time FROM run)
SELECT subscriber_id, mig_load_num, mig_status_flg, count(*) AS row_count
FROM (
    WITH run AS (FROM next_run), listed AS $outcome_listed, ledger AS $outcome_ledger
    FROM $select_wave
)
GROUP BY ALL
