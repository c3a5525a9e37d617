WITH latest AS (
    SELECT prod_ident, actn AS last_action, h.ident AS order_id, inter_date_compl AS completed_at
    FROM all_items i
    JOIN all_headers h ON h.ident = i.busn_inter_ident AND h.repo = i.repo
    WHERE i.repo = 'fulfilment' AND actn IN ('add', 'modify', 'delete')
      AND h.inter_status = 'completed' AND inter_date_compl IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY prod_ident ORDER BY inter_date_compl DESC, h.ident DESC, actn DESC
    )
)
SELECT DISTINCT prod_ident, status, last_action, order_id, completed_at
FROM latest
JOIN installed ON ident = prod_ident
WHERE prod_num = 'SUBI000' AND (status = 'inactive') <> (last_action = 'delete')
