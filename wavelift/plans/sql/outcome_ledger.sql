SELECT subscriber_id, service_flg, service_attr_flg, service_point_flg, customer_flg, customer_id
FROM outcome
WHERE mig_load_num IS NULL
