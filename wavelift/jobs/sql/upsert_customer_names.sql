WITH latest AS (
    SELECT remote_names.*
    FROM remote_names JOIN run ON mig_load_num = wave
    WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created DESC, first_name DESC, family_name DESC, account_type DESC,
                 customer_code DESC, mig_status_flg DESC, name DESC
    )
)
SELECT *, 'kept' AS action FROM local_names ANTI JOIN latest USING (customer_id, mig_load_num)
UNION ALL
SELECT *, 'updated' FROM latest SEMI JOIN local_names USING (customer_id, mig_load_num)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN local_names USING (customer_id, mig_load_num)
