SELECT subscriber_id, prod_num AS sub_type, 'Y' AS mig_status_flg,
       (SELECT wave FROM run) AS mig_load_num
FROM $subscriber_products
WHERE prod_num = 'SUBI000'
  AND subscriber_id NOT IN (SELECT subscriber_id FROM $captured_links WHERE open_item)
