SELECT subscriber_id, order_id, sub_type, mig_status_flg, mig_load_num, created
FROM outcome
WHERE mig_load_num IS NOT NULL
