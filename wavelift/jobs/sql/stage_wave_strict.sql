WITH strictness AS (SELECT true AS strict)
SELECT * FROM $stage_wave
