SELECT prod_ident, subscriber_id, prod_num, status,
       coalesce(subscriber_id IN (SELECT subscriber_id FROM listed WHERE mig_status_flg = 'Y'), false)
           AS whitelisted
FROM carriers
JOIN installed ON ident = prod_ident
ANTI JOIN (FROM installed_attrs WHERE attr = 'oss_provisioning') USING (prod_ident)
WHERE status <> 'inactive'
