WITH sizes AS (
    SELECT customer_id, count(*) AS subscribers
    FROM (
        SELECT subscriber_id, min(customer_id) AS customer_id
        FROM $subscriber_products
        JOIN owners USING (prod_ident)
        WHERE prod_num = 'SUBI000' AND subscriber_id IS NOT NULL AND customer_id IS NOT NULL
          AND subscriber_id NOT IN $moved_subscribers
        GROUP BY 1
    )
    GROUP BY 1
)
SELECT customer_id, subscribers,
       (sum(subscribers) OVER (ORDER BY subscribers, customer_id) - subscribers)::BIGINT
           AS subscribers_before,
       (wave + 1 + 4 * subscribers_before // sum(subscribers) OVER ())::BIGINT AS planned_wave
FROM sizes, run
