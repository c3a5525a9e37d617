SELECT * FROM local_names
UNION ALL
SELECT * FROM remote_names
ANTI JOIN (FROM local_names JOIN run ON mig_load_num = wave) USING (customer_id)
