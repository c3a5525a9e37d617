WITH after_0 AS (FROM listed WHERE false UNION ALL BY NAME FROM ledger WHERE false),
after_1 AS (WITH previous AS (FROM after_0), following_wave AS (SELECT 1) FROM $following_outcome),
after_2 AS (WITH previous AS (FROM after_1), following_wave AS (SELECT 2) FROM $following_outcome),
after_3 AS (WITH previous AS (FROM after_2), following_wave AS (SELECT 3) FROM $following_outcome),
after_4 AS (WITH previous AS (FROM after_3), following_wave AS (SELECT 4) FROM $following_outcome),
after_5 AS (WITH previous AS (FROM after_4), following_wave AS (SELECT 5) FROM $following_outcome),
states AS (
    SELECT *, [service_flg, service_attr_flg, service_point_flg, customer_flg] AS flags
    FROM (FROM after_1 UNION ALL FROM after_2 UNION ALL FROM after_3 UNION ALL FROM after_4
          UNION ALL FROM after_5)
)
SELECT wave AS mig_load_num,
       count(*) FILTER (states.mig_load_num = wave) AS listed_rows,
       count(*) FILTER (states.mig_load_num = wave AND mig_status_flg = 'Y') AS selected_rows,
       count(service_flg) AS progress_rows,
       count(*) FILTER (list_contains(flags, 'Y')) AS started_rows,
       count(*) FILTER (flags = ['Y', 'Y', 'Y', 'Y']) AS finished_rows
FROM range(1, 6) waves(wave)
LEFT JOIN states ON after_wave = wave
GROUP BY wave
