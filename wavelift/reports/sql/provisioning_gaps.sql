WITH live AS (
    SELECT subscriber_id,
           EXISTS (FROM installed_attrs a WHERE a.prod_ident = ident AND attr = 'oss_provisioning')
               AS provisioned,
           EXISTS (FROM ledger l WHERE l.subscriber_id = c.subscriber_id AND service_flg = 'Y')
               AS recorded
    FROM carriers c JOIN installed ON ident = prod_ident
    WHERE prod_num = 'SUBI000' AND status <> 'inactive' AND subscriber_id IS NOT NULL
)
SELECT subscriber_id, if(recorded, 'not_provisioned', 'not_recorded') AS gap
FROM live
GROUP BY subscriber_id, recorded
HAVING bool_and(provisioned <> recorded)
