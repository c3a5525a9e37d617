WITH profiles AS (
    SELECT access.parent_ident AS prod_ident, a.val
    FROM installed_attrs a
    JOIN installed line ON line.ident = a.prod_ident
    JOIN installed access ON access.ident = line.parent_ident AND access.status = 'active'
    WHERE a.attr = 'mmo_profile'
),
addresses AS (FROM installed_attrs WHERE attr = 'installation_address'),
subscriptions AS (SELECT ident AS prod_ident, status FROM installed WHERE prod_num = 'SUBI000'),
defects AS (
    SELECT prod_ident, 'status' AS defect FROM subscriptions WHERE status IS NULL
    UNION SELECT prod_ident, 'customer_id' FROM owners WHERE customer_id IS NULL
    UNION SELECT prod_ident, 'address_missing' FROM subscriptions ANTI JOIN addresses USING (prod_ident)
    UNION SELECT prod_ident, 'address_placeholder' FROM addresses WHERE val IS NULL
    UNION SELECT prod_ident, 'Class of Service' FROM profiles WHERE val IS NULL
    UNION SELECT prod_ident, 'Technology Type' FROM profiles
          WHERE val IS NULL OR left(val, 4) NOT IN ('DSLA', 'DSLV')
)
SELECT DISTINCT prod_ident, subscriber_id, defect
FROM subscriptions
JOIN carriers USING (prod_ident)
JOIN defects USING (prod_ident)
WHERE subscriber_id IS NOT NULL
