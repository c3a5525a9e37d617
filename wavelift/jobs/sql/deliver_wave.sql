WITH held AS $failed_subscribers,
served AS (SELECT customer_id FROM $stage_services WHERE service_instance_id NOT IN (FROM held)),
records AS (
    SELECT *,
           if(table_name = 'customers', coalesce(record_id IN (FROM served), false),
              record_id NOT IN (FROM held)) AS delivered
    FROM $stage_wave
)
SELECT table_name, coalesce(sum(row_count) FILTER (delivered), 0)::BIGINT AS delivered_rows,
       coalesce(sum(row_count) FILTER (NOT delivered), 0)::BIGINT AS held_rows,
       count(*) FILTER (delivered) AS delivered_records
FROM unnest(['services', 'service_attrs', 'service_points', 'customers']) names(table_name)
LEFT JOIN records USING (table_name)
GROUP BY 1
