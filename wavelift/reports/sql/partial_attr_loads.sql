WITH accepted AS (
    FROM acks
    WHERE target_table = 'service_attrs' AND mig_status_flg = 'S' AND record_id IS NOT NULL
      AND mig_load_num IS NOT NULL
),
expected AS (
    SELECT DISTINCT record_id, mig_load_num,
           unnest(['Channel Owner', 'Class of Service', 'Medium', 'Service Model',
                   'Service Provider', 'Technology Type']) AS attr_name
    FROM accepted
)
SELECT record_id AS subscriber_id, mig_load_num, 6 - count(*) AS accepted_names,
       string_agg(attr_name, ', ' ORDER BY attr_name) AS missing_names
FROM expected ANTI JOIN accepted USING (record_id, mig_load_num, attr_name)
GROUP BY record_id, mig_load_num
