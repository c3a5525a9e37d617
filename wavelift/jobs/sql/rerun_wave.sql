WITH list_once AS MATERIALIZED $select_wave,
ledger_once AS MATERIALIZED $progress_register,
names_once AS MATERIALIZED $sync_customer_names,
list_twice AS (WITH listed AS (FROM list_once), ledger AS (FROM ledger_once) FROM $select_wave),
ledger_twice AS (
    WITH listed AS (FROM list_once), ledger AS (FROM ledger_once) FROM $progress_register
)
FROM (
    WITH listed AS (FROM list_twice), local_names AS (FROM names_once),
    -- Staged twice, nobody has a single service row, so all who are in every table are marked.
    marked AS (
        SELECT subscriber_id
        FROM $staged_counts
        JOIN $subscriber_crosswalk ON subscriber_id = subscriber_id_surrogate
        JOIN $sync_customer_names ON customer_id = customer_id_surrogate
        JOIN run ON mig_load_num = wave
        WHERE least(service_rows, attr_rows, point_rows) > 0
    )
    SELECT 'whitelist' AS table_name, count(*) AS row_count,
           count(*) FILTER (mig_status_flg = 'Y') AS flagged_rows
    FROM listed
    UNION ALL SELECT 'progress', count(*), NULL FROM ledger_twice
    UNION ALL SELECT 'services', 2 * count(*), NULL FROM $stage_services
    UNION ALL SELECT 'service_attrs', 2 * count(*), NULL FROM $stage_service_attrs
    UNION ALL SELECT 'service_points', 2 * count(*), NULL FROM $stage_service_points
    UNION ALL SELECT 'customers', 2 * count(*), NULL FROM $stage_customers
    UNION ALL SELECT 'customer_names', count(*), NULL FROM $sync_customer_names
    UNION ALL SELECT 'errors', count(*), NULL FROM $error_report
    UNION ALL SELECT 'crosswalk', count(*), NULL FROM $subscriber_crosswalk
    UNION ALL
    SELECT 'whitelist_check', count(*), count(*) FILTER (subscriber_id IN (FROM marked))
    FROM listed JOIN run ON mig_load_num = wave
)
