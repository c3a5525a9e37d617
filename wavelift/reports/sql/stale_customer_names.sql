WITH newest AS (
    SELECT all_names.*
    FROM all_names JOIN run ON mig_load_num = wave
    QUALIFY 1 = row_number() OVER (
        PARTITION BY repo, customer_id
        ORDER BY created DESC, first_name DESC, family_name DESC, account_type DESC,
                 customer_code DESC, mig_status_flg DESC, name DESC
    )
),
cells AS (
    FROM newest UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (first_name, family_name, name, account_type, customer_code)
    )
)
SELECT customer_id, column_name, l.cell AS local_value, r.cell AS remote_value
FROM cells l JOIN cells r USING (customer_id, column_name)
WHERE l.repo = 'local' AND r.repo = 'remote' AND l.cell IS DISTINCT FROM r.cell
  AND (l.created IS NULL OR r.created >= l.created)
