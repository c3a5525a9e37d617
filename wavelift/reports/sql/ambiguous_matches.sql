WITH pairs AS (SELECT subscriber_id_surrogate AS subscriber_id FROM $subscriber_crosswalk)
FROM (
    SELECT 'catalogue' AS kind, prod_num AS match_key, count(*) AS match_count
    FROM specs
    WHERE prod_num IN (SELECT product_code FROM $stage_services)
    GROUP BY ALL
    UNION ALL
    SELECT 'address', prod_ident, count(*)
    FROM installed_attrs
    WHERE attr = 'installation_address' AND prod_ident IN (
        SELECT prod_ident
        FROM $staged_products JOIN owners USING (prod_ident) JOIN $adding_orders USING (prod_ident)
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'snapshot', subscriber_id, count(*)
    FROM pairs
    WHERE subscriber_id IN (SELECT subscriber_id FROM listed JOIN run ON mig_load_num = wave)
    GROUP BY ALL
    UNION ALL
    SELECT 'progress', subscriber_id, count(*)
    FROM pairs JOIN ledger USING (subscriber_id)
    WHERE customer_id IS NULL
    GROUP BY ALL
)
WHERE match_count > 1
