WITH due AS (
    SELECT DISTINCT subscriber_id, prod_ident FROM $subscriber_products
    SEMI JOIN (FROM listed JOIN run ON mig_load_num = wave WHERE mig_status_flg = 'Y')
        USING (subscriber_id)
),
attached(prod_ident, subscriber_id, cause) AS (
    SELECT ident, NULL, 'product_rows' FROM installed WHERE status <> 'inactive'
    UNION ALL SELECT prod_ident, subscriber_id, 'subscriber_attrs' FROM carriers
        WHERE subscriber_id IS NOT NULL
    UNION ALL SELECT prod_ident, NULL, 'customer_roles' FROM owners
    UNION ALL SELECT prod_ident, NULL, 'adding_orders' FROM $adding_orders
),
counts(subscriber_id, cause, found) AS (
    SELECT d.subscriber_id, cause, count(*) FROM due d JOIN attached a USING (prod_ident)
    WHERE coalesce(a.subscriber_id = d.subscriber_id, true)
    GROUP BY d.subscriber_id, cause, prod_ident
    UNION ALL SELECT subscriber_id, 'products', count(*) FROM due GROUP BY subscriber_id
    UNION ALL SELECT subscriber_id, 'dsl_chains', count(*)
    FROM $dsl_profiles SEMI JOIN due USING (subscriber_id) GROUP BY subscriber_id
)
SELECT subscriber_id, cause, max(found) AS factor FROM counts WHERE found > 1 GROUP BY ALL
