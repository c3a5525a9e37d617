WITH found AS (FROM carriers JOIN installed ON ident = prod_ident WHERE subscriber_id IS NOT NULL),
internet AS (FROM found WHERE prod_num = 'SUBI000'),
due AS (FROM $subscriber_products WHERE prod_num = 'SUBI000' AND subscriber_id IS NOT NULL),
open_orders AS $open_order_subscribers
SELECT DISTINCT subscriber_id,
       CASE
           WHEN subscriber_id NOT IN (SELECT subscriber_id FROM internet) THEN 'no_internet_product'
           WHEN subscriber_id NOT IN (SELECT subscriber_id FROM internet WHERE status <> 'inactive')
               THEN 'inactive'
           WHEN subscriber_id NOT IN (SELECT subscriber_id FROM due) THEN 'provisioned'
           WHEN subscriber_id IN (SELECT subscriber_id FROM open_orders WHERE open_item)
               THEN 'open_item'
           WHEN subscriber_id IN (SELECT subscriber_id FROM $multi_dsl_subscribers) THEN 'multi_dsl'
           WHEN subscriber_id IN (SELECT subscriber_id FROM open_orders WHERE open_header)
               THEN 'open_header'
           WHEN subscriber_id IN $moved_subscribers THEN 'migrated'
           ELSE 'eligible'
       END AS reason
FROM found
