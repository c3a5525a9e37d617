SELECT (SELECT count(*) FROM $sync_customer_names) AS name_rows,
       (SELECT count(*) FROM $error_report) AS error_rows,
       (SELECT count(*) FROM $validate_wave WHERE mig_status_flg_check = 'X') AS mismatch_rows,
       count(*) FILTER (service_flg = 'Y') AS service_flags,
       count(*) FILTER (service_attr_flg = 'Y') AS service_attr_flags,
       count(*) FILTER (service_point_flg = 'Y') AS service_point_flags,
       count(*) FILTER (customer_flg = 'Y') AS customer_flags
FROM $confirm_wave
