SELECT subscriber_id_surrogate AS subscriber_id, min(customer_id_surrogate) AS customer_id
FROM $subscriber_crosswalk
GROUP BY 1
HAVING count(*) = 1
