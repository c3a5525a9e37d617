SELECT subscriber_id AS subscriber_id_check, order_id AS order_id_check,
       sub_type AS sub_type_check,
       if(subscriber_id IN (SELECT subscriber_id FROM $reconcile_detail), 'X', mig_status_flg)
           AS mig_status_flg_check,
       mig_load_num AS mig_load_num_check, created AS created_check,
       customer_id AS customer_id_check
FROM listed
JOIN run ON mig_load_num = wave
LEFT JOIN $single_customers USING (subscriber_id)
