-- One row per item that added a product and header row of its order.
SELECT i.prod_ident, h.ident AS order_id
FROM all_items i
JOIN all_headers h ON h.ident = i.busn_inter_ident AND h.repo = i.repo
WHERE i.repo = 'fulfilment' AND i.actn = 'add'
  AND (NOT (FROM strictness) OR (h.obj_id = 'CustomerProductOrder' AND h.inter_status = 'completed'))
