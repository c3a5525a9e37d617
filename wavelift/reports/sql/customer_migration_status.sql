WITH counted AS (
    SELECT customer_id, subscriber_id, count(DISTINCT flag) FILTER (state = 'Y') AS flags
    FROM $confirm_wave UNPIVOT INCLUDE NULLS (state FOR flag IN (COLUMNS('_flg$')))
    WHERE customer_id IS NOT NULL AND subscriber_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, count(*) AS subscribers, count(*) FILTER (flags = 4) AS fully_moved,
       count(*) FILTER (flags BETWEEN 1 AND 3) AS partly_moved,
       count(*) FILTER (flags = 0) AS not_moved,
       CASE WHEN min(flags) = 4 THEN 'done' WHEN max(flags) = 0 THEN 'waiting' ELSE 'split' END
           AS state
FROM counted
GROUP BY 1
