WITH chosen AS (
    SELECT DISTINCT subscriber_id FROM listed JOIN run ON mig_load_num = wave
    WHERE mig_status_flg = 'Y' AND subscriber_id IS NOT NULL
),
due AS $subscriber_products,
owned AS (SELECT * FROM due SEMI JOIN owners USING (prod_ident)),
missing AS (
    SELECT subscriber_id, 'services' AS table_name
    FROM chosen ANTI JOIN $stage_services ON subscriber_id = service_instance_id
    UNION ALL SELECT subscriber_id, 'service_attrs'
    FROM chosen ANTI JOIN $stage_service_attrs ON subscriber_id = service_instance_id
    UNION ALL SELECT subscriber_id, 'service_points'
    FROM chosen ANTI JOIN $stage_service_points ON subscriber_id = service_instance_id
)
SELECT subscriber_id, table_name, CASE
    WHEN subscriber_id IN (SELECT subscriber_id FROM due) IS NOT TRUE THEN 'no_product_to_move'
    WHEN subscriber_id IN (SELECT subscriber_id FROM owned) IS NOT TRUE THEN 'no_customer_role'
    WHEN table_name = 'service_points' THEN 'no_adding_order'
    WHEN subscriber_id IN (
        SELECT subscriber_id FROM owned
        WHERE prod_num = 'SUBI000' AND status IN ('active', 'suspended')
    ) THEN 'no_dsl_line'
    ELSE 'no_internet_service' END AS reason
FROM missing
