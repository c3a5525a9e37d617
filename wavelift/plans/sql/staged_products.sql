SELECT * EXCLUDE (whitelisted)
FROM $subscriber_products
WHERE whitelisted
  AND (NOT (FROM strictness) OR (prod_num = 'SUBI000' AND status IN ('active', 'suspended')))
