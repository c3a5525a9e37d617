SELECT subscriber_id, l.customer_id AS old_customer_id,
       if(matches > 1, l.customer_id, fresh) AS customer_id,
       CASE
           WHEN matches > 1 THEN 'ambiguous'
           WHEN l.customer_id IS NOT DISTINCT FROM fresh THEN 'same'
           WHEN l.customer_id IS NULL THEN 'filled'
           WHEN fresh IS NULL THEN 'cleared'
           ELSE 'replaced'
       END AS outcome
FROM ledger l
LEFT JOIN (
    SELECT subscriber_id_surrogate AS subscriber_id, count(*) AS matches,
           min(customer_id_surrogate) AS fresh
    FROM $subscriber_crosswalk
    GROUP BY 1
) USING (subscriber_id)
