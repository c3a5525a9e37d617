WITH accepted AS (
    SELECT target_table, record_id FROM acks JOIN run ON mig_load_num = wave
    WHERE mig_status_flg = 'S'
)
SELECT subscriber_id,
       if(subscriber_id IN (SELECT record_id FROM accepted WHERE target_table = 'services'),
          'Y', service_flg) AS service_flg,
       if(subscriber_id IN (SELECT record_id FROM accepted WHERE target_table = 'service_attrs'),
          'Y', service_attr_flg) AS service_attr_flg,
       if(subscriber_id IN (SELECT record_id FROM accepted WHERE target_table = 'service_points'),
          'Y', service_point_flg) AS service_point_flg,
       if(customer_id IN (SELECT record_id FROM accepted WHERE target_table = 'customers'),
          'Y', customer_flg) AS customer_flg,
       customer_id
FROM $progress_fill_customer
