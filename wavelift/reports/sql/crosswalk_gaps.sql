WITH found AS (SELECT * FROM carriers JOIN installed ON ident = prod_ident),
subscriptions AS (FROM found WHERE starts_with(prod_num, 'SUB')),
running AS (FROM subscriptions WHERE status = 'active'),
owned AS (FROM running JOIN owners USING (prod_ident)),
searched AS (
    SELECT subscriber_id,
           CASE
               WHEN subscriber_id IN (SELECT subscriber_id FROM owned WHERE customer_id IS NOT NULL)
                   THEN NULL
               WHEN subscriber_id IN (SELECT subscriber_id FROM owned) THEN 'null_party'
               WHEN subscriber_id IN (SELECT subscriber_id FROM running) THEN 'no_customer_role'
               WHEN subscriber_id IN (SELECT subscriber_id FROM subscriptions) THEN 'not_active'
               WHEN subscriber_id IN (SELECT subscriber_id FROM found) THEN 'other_code'
               ELSE 'no_product'
           END AS reason,
           mig_load_num
    FROM listed
)
SELECT subscriber_id, reason, max(mig_load_num) AS last_wave
FROM searched
WHERE subscriber_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
