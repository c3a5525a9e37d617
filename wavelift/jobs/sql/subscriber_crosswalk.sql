SELECT DISTINCT subscriber_id AS subscriber_id_surrogate, customer_id AS customer_id_surrogate
FROM carriers
JOIN owners USING (prod_ident)
JOIN installed ON ident = prod_ident
WHERE status = 'active' AND starts_with(prod_num, 'SUB')
  AND subscriber_id IN (SELECT subscriber_id FROM listed)
