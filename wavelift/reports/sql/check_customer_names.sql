SELECT DISTINCT service_instance_id AS subscriber_id, customer_id, account_type,
       if(account_type = 'Business',
          if(n.name IS NULL, 'NAME, ', NULL),
          concat(if(first_name IS NULL, 'FIRST_NAME, ', ''),
                 if(family_name IS NULL, 'FAMILY_NAME, ', ''))) AS failed_columns
FROM $sync_customer_names n
JOIN $stage_services USING (customer_id, mig_load_num)
WHERE (account_type IN ('Business', 'Residential') AND (first_name IS NULL OR family_name IS NULL))
   OR (account_type = 'Business' AND n.name IS NULL)
