WITH own_rows AS (SELECT listed.* FROM listed JOIN run ON mig_load_num = wave)
SELECT table_name, record_id, standard.row_count AS any_wave_rows,
       coalesce(own.row_count, 0) AS own_wave_rows
FROM $stage_wave standard
LEFT JOIN (WITH listed AS (FROM own_rows) FROM $stage_wave) own USING (table_name, record_id)
