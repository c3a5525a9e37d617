SELECT subscriber_id, min(customer_id) AS customer_id,
       coalesce(subscriber_id IN (
           SELECT record_id FROM acks
           WHERE target_table IN ('services', 'service_attrs', 'service_points')
       ), false) AS ever_sent
FROM $confirm_wave
WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id
HAVING count(*) FILTER (customer_flg = 'Y') > 0
   AND count(*) FILTER ('Y' IN (service_flg, service_attr_flg, service_point_flg)) = 0
