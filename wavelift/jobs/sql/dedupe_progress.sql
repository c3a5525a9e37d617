SELECT subscriber_id, if(bool_or(COLUMNS('_flg$') = 'Y'), 'Y', 'N'),
       if(count(DISTINCT customer_id) = 1, min(customer_id), NULL) AS customer_id,
       count(*) AS merged_rows
FROM ledger
WHERE subscriber_id IS NOT NULL
GROUP BY 1
