SELECT subscriber_id AS service_instance_id,
       unnest(['Medium', 'Service Provider', 'Channel Owner', 'Technology Type', 'Service Model',
               'Class of Service']) AS name,
       unnest(['Metallic', 'TMCZ', 'CETIN', technology, 'WS - MMO', tariff]) AS value,
       (SELECT wave FROM run) AS mig_load_num
FROM $staged_products
JOIN owners USING (prod_ident)
JOIN $dsl_profiles USING (subscriber_id)
WHERE prod_num = 'SUBI000' AND status IN ('active', 'suspended')
