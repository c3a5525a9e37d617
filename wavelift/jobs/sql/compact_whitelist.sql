SELECT *, count(*) OVER (PARTITION BY subscriber_id, mig_load_num) AS merged_rows
FROM listed
WHERE subscriber_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY subscriber_id, mig_load_num
    ORDER BY mig_status_flg IS NOT DISTINCT FROM 'Y' DESC, created DESC, order_id DESC,
             sub_type DESC, mig_status_flg DESC
)
