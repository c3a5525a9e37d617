SELECT DISTINCT subscriber_id
FROM ledger
WHERE subscriber_id IS NOT NULL
  AND 'Y' IN (service_flg, service_attr_flg, service_point_flg, customer_flg)
