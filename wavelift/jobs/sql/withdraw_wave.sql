WITH undone AS (
    SELECT target_table, record_id FROM acks WHERE mig_status_flg = 'S' AND mig_load_num = 4
    EXCEPT
    SELECT target_table, record_id FROM acks WHERE mig_status_flg = 'S' AND mig_load_num <> 4
)
SELECT subscriber_id,
       if(service_flg = 'Y'
          AND subscriber_id IN (SELECT record_id FROM undone WHERE target_table = 'services'),
          'N', service_flg) AS service_flg,
       if(service_attr_flg = 'Y'
          AND subscriber_id IN (SELECT record_id FROM undone WHERE target_table = 'service_attrs'),
          'N', service_attr_flg) AS service_attr_flg,
       if(service_point_flg = 'Y'
          AND subscriber_id IN (SELECT record_id FROM undone WHERE target_table = 'service_points'),
          'N', service_point_flg) AS service_point_flg,
       if(customer_flg = 'Y'
          AND customer_id IN (SELECT record_id FROM undone WHERE target_table = 'customers'),
          'N', customer_flg) AS customer_flg,
       customer_id
FROM ledger
