WITH outcome AS MATERIALIZED $wave_outcome,
listed AS $outcome_listed,
ledger AS $outcome_ledger
SELECT subscriber_id, selected, coalesce(COLUMNS('_rows$'), 0),
       subscriber_id IN (SELECT subscriber_id FROM $reconcile_detail) AS count_mismatch,
       coalesce(flags_set, 0) AS flags_set
FROM (
    SELECT subscriber_id, bool_or(mig_status_flg = 'Y') AS selected
    FROM listed JOIN run ON mig_load_num = wave
    WHERE subscriber_id IS NOT NULL
    GROUP BY 1
)
LEFT JOIN $staged_counts USING (subscriber_id)
LEFT JOIN (SELECT subscriber_id, count(*) AS error_rows FROM $error_report GROUP BY 1)
    USING (subscriber_id)
LEFT JOIN (
    SELECT subscriber_id, count(DISTINCT flag) AS flags_set
    FROM (UNPIVOT ledger ON COLUMNS('_flg$') INTO NAME flag VALUE state)
    WHERE state = 'Y'
    GROUP BY 1
) USING (subscriber_id)
