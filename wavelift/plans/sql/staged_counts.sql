SELECT record_id AS subscriber_id,
       coalesce(sum(row_count) FILTER (table_name = 'services'), 0)::BIGINT AS service_rows,
       coalesce(sum(row_count) FILTER (table_name = 'service_attrs'), 0)::BIGINT AS attr_rows,
       coalesce(sum(row_count) FILTER (table_name = 'service_points'), 0)::BIGINT AS point_rows
FROM $stage_wave
WHERE table_name <> 'customers'
GROUP BY 1
