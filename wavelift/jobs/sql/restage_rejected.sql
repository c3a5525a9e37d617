SELECT table_name, record_id, staged_rows AS row_count, rejected_rows AS rejections,
       wave + 1 AS mig_load_num
FROM $ack_reconciliation, run
WHERE outcome = 'rejected'
