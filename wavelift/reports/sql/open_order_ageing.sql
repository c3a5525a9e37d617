WITH unfinished AS (
    SELECT ident AS order_id, inter_status, run_time::DATE - created::DATE AS age
    FROM all_headers, run
    WHERE repo = 'capture' AND inter_status NOT IN ('completed', 'cancelled')
)
SELECT inter_status,
       CASE
           WHEN age IS NULL THEN 'unknown'
           WHEN age <= 7 THEN 'week'
           WHEN age <= 30 THEN 'month'
           WHEN age <= 90 THEN 'quarter'
           ELSE 'older'
       END AS age_band,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT subscriber_id) AS blocked_subscribers
FROM unfinished
LEFT JOIN $captured_links USING (order_id)
GROUP BY ALL
