WITH live_customers AS (
    SELECT DISTINCT subscriber_id, customer_id
    FROM carriers
    JOIN owners USING (prod_ident)
    JOIN installed ON ident = prod_ident
    WHERE status <> 'inactive' AND starts_with(prod_num, 'SUB')
),
name_counts AS (
    SELECT subscriber_id, count(*) AS name_rows
    FROM live_customers
    JOIN $sync_customer_names USING (customer_id)
    JOIN run ON mig_load_num = wave
    GROUP BY 1
),
counts AS (
    SELECT DISTINCT subscriber_id, coalesce(COLUMNS('_rows$'), 0)
    FROM listed
    JOIN run ON mig_load_num = wave
    LEFT JOIN $staged_counts USING (subscriber_id)
    LEFT JOIN name_counts USING (subscriber_id)
    WHERE mig_status_flg = 'Y' AND subscriber_id IS NOT NULL
)
SELECT * FROM counts WHERE [service_rows, attr_rows, point_rows, name_rows] <> [1, 6, 1, 1]
