-- The head of every statement: the inputs with empty text as null, and the run's parameters.
-- A statement about several stages redefines run, listed, ledger or local_names in between.
WITH run AS (SELECT 5::BIGINT AS wave, TIMESTAMP '2024-03-18' AS run_time),
all_products AS (SELECT nullif(COLUMNS(*), '') FROM products),
all_attrs AS (SELECT nullif(COLUMNS(*), '') FROM product_attrs),
all_items AS (SELECT nullif(COLUMNS(*), '') FROM order_items),
all_headers AS (
    SELECT nullif(COLUMNS(* EXCLUDE (inter_date_compl, created)), ''), inter_date_compl, created
    FROM order_headers
),
all_names AS (
    SELECT nullif(COLUMNS('^(customer_id|first_name|family_name|account_type|customer_code)$'), ''),
           nullif(mig_status_flg, '') AS mig_status_flg, mig_load_num, created,
           nullif(name, '') AS name, repo
    FROM customer_names
),
installed AS (SELECT * FROM all_products WHERE repo = 'installed'),
installed_attrs AS (
    SELECT prod_ident, prod_spec_char_ident AS attr, val FROM all_attrs WHERE repo = 'installed'
),
carriers AS (
    SELECT prod_ident, val AS subscriber_id FROM installed_attrs WHERE attr = 'subscriber_id'
),
roles AS (SELECT nullif(COLUMNS(*), '') FROM product_roles),
owners AS (
    SELECT prod_ident, ref_party_ident AS customer_id FROM roles WHERE involve_role = 'customer'
),
specs AS (SELECT nullif(COLUMNS(*), '') FROM product_specs),
order_details AS (SELECT nullif(COLUMNS(*), '') FROM order_attrs),
account_rows AS (SELECT nullif(COLUMNS(*), '') FROM accounts),
local_names AS (SELECT * EXCLUDE (repo) FROM all_names WHERE repo = 'local'),
remote_names AS (SELECT * EXCLUDE (repo) FROM all_names WHERE repo = 'remote'),
acks AS (
    SELECT nullif(COLUMNS(* EXCLUDE (mig_load_num, created)), ''), mig_load_num, created
    FROM load_acks
),
listed AS (
    SELECT nullif(COLUMNS(* EXCLUDE (mig_load_num, created)), ''), mig_load_num, created
    FROM whitelist
),
ledger AS (SELECT nullif(COLUMNS(*), '') FROM progress),
strictness AS (SELECT false AS strict)
