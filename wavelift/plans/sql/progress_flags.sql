SELECT subscriber_id,
       unnest(['service_flg', 'service_attr_flg', 'service_point_flg', 'customer_flg']) AS flag_name,
       unnest([service_flg, service_attr_flg, service_point_flg, customer_flg]) AS state,
       unnest(['services', 'service_attrs', 'service_points', 'customers']) AS target_table,
       unnest([subscriber_id, subscriber_id, subscriber_id, customer_id]) AS record_id
FROM ledger
WHERE subscriber_id IS NOT NULL
