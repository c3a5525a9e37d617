-- Whitelist and ledger after selecting and confirming a wave, in one table: ledger rows have no wave.
WITH new_list AS MATERIALIZED $select_wave,
new_ledger AS MATERIALIZED $progress_register
SELECT * FROM new_list
UNION ALL BY NAME
SELECT * FROM (WITH listed AS (FROM new_list), ledger AS (FROM new_ledger) FROM $confirm_wave)
