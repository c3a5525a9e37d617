WITH nobody AS (FROM listed WHERE false),
sides AS (
    SELECT 'stored' AS side, * FROM listed
    UNION ALL
    SELECT 'fresh', * FROM (WITH listed AS (FROM nobody) FROM $select_wave)
),
states AS (
    SELECT side, subscriber_id, if(bool_or(mig_status_flg = 'Y'), 'selected', 'excluded') AS state
    FROM sides JOIN run ON mig_load_num = wave
    WHERE subscriber_id IS NOT NULL
    GROUP BY side, subscriber_id
)
SELECT subscriber_id, coalesce(min(state) FILTER (side = 'stored'), 'absent') AS stored_state,
       coalesce(min(state) FILTER (side = 'fresh'), 'absent') AS fresh_state
FROM states
GROUP BY 1
HAVING stored_state <> fresh_state
