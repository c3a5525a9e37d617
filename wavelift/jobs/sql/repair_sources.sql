WITH new_products AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code IN ['active', 'suspended', 'inactive']
        IF lower(code) = lower(trim(status, ' '))
        AND strlen(code) = strlen(trim(status, ' '))
    ][1], status) AS status, coalesce([
        code FOR code IN ['SUBI000']
        IF lower(code) = lower(trim(prod_num, ' '))
        AND strlen(code) = strlen(trim(prod_num, ' '))
    ][1], prod_num) AS prod_num)
    FROM all_products
),
new_attrs AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code
        IN ['subscriber_id', 'oss_provisioning', 'mmo_profile', 'installation_address']
        IF lower(code) = lower(trim(prod_spec_char_ident, ' '))
        AND strlen(code) = strlen(trim(prod_spec_char_ident, ' '))
    ][1], prod_spec_char_ident) AS prod_spec_char_ident)
    FROM all_attrs
),
new_roles AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code IN ['customer']
        IF lower(code) = lower(trim(involve_role, ' '))
        AND strlen(code) = strlen(trim(involve_role, ' '))
    ][1], involve_role) AS involve_role)
    FROM roles
),
new_specs AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code IN ['SUBI000']
        IF lower(code) = lower(trim(prod_num, ' '))
        AND strlen(code) = strlen(trim(prod_num, ' '))
    ][1], prod_num) AS prod_num)
    FROM specs
),
new_headers AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code IN ['completed', 'cancelled']
        IF lower(code) = lower(trim(inter_status, ' '))
        AND strlen(code) = strlen(trim(inter_status, ' '))
    ][1], inter_status) AS inter_status)
    FROM all_headers
),
new_items AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (coalesce([
        code FOR code IN ['completed', 'cancelled']
        IF lower(code) = lower(trim(inter_status, ' '))
        AND strlen(code) = strlen(trim(inter_status, ' '))
    ][1], inter_status) AS inter_status, coalesce([
        code FOR code IN ['add']
        IF lower(code) = lower(trim(actn, ' '))
        AND strlen(code) = strlen(trim(actn, ' '))
    ][1], actn) AS actn)
    FROM all_items
)
SELECT subscriber_id, coalesce(old.state, 'excluded') AS state_before,
       coalesce(new.state, 'excluded') AS state_after
FROM $wave_states old
FULL JOIN (
    WITH all_products AS (FROM new_products), all_attrs AS (FROM new_attrs),
    all_headers AS (FROM new_headers), all_items AS (FROM new_items),
    roles AS (FROM new_roles), specs AS (FROM new_specs),
    installed AS (FROM all_products WHERE repo = 'installed'),
    installed_attrs AS (
        SELECT prod_ident, prod_spec_char_ident AS attr, val FROM all_attrs WHERE repo = 'installed'
    ),
    carriers AS (
        SELECT prod_ident, val AS subscriber_id FROM installed_attrs WHERE attr = 'subscriber_id'
    ),
    owners AS (
        SELECT prod_ident, ref_party_ident AS customer_id FROM roles WHERE involve_role = 'customer'
    )
    FROM $wave_states
) new USING (subscriber_id)
WHERE state_before <> state_after
