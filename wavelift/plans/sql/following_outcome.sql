-- The outcome of the wave after the one in previous.
WITH outcome AS (FROM previous),
run AS (SELECT (FROM following_wave) AS wave, TIMESTAMP '2024-03-18' AS run_time),
listed AS $outcome_listed,
ledger AS $outcome_ledger
SELECT *, (SELECT wave FROM run) AS after_wave FROM $wave_outcome
