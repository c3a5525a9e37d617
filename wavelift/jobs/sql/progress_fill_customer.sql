SELECT l.* REPLACE (if(fill.subscriber_id IS NULL, l.customer_id, fill.customer_id) AS customer_id)
FROM ledger l
LEFT JOIN (
    SELECT * FROM $single_customers
    WHERE subscriber_id IN (SELECT subscriber_id FROM ledger WHERE customer_id IS NULL)
) fill ON fill.subscriber_id = l.subscriber_id
