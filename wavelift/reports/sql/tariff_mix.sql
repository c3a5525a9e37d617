SELECT technology, tariff, count(DISTINCT subscriber_id) AS subscribers,
       count(DISTINCT subscriber_id) FILTER (subscriber_id IN (
           SELECT subscriber_id FROM listed JOIN run ON mig_load_num = wave WHERE mig_status_flg = 'Y'
       )) AS selected,
       count(DISTINCT subscriber_id) FILTER (subscriber_id IN (
           SELECT subscriber_id FROM ledger WHERE service_flg = 'Y'
       )) AS moved
FROM $dsl_profiles
WHERE subscriber_id IS NOT NULL
GROUP BY ROLLUP (technology, tariff)
HAVING count(*) > 0
