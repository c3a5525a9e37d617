-- Each captured item with its header and the subscribers of its product.
SELECT a.val AS subscriber_id, h.ident AS order_id,
       coalesce(i.inter_status NOT IN ('completed', 'cancelled'), false) AS open_item,
       coalesce(h.inter_status NOT IN ('completed', 'cancelled'), false) AS open_header
FROM all_items i
JOIN all_headers h ON h.ident = i.busn_inter_ident AND h.repo = i.repo
JOIN all_products p ON p.ident = i.prod_ident AND p.repo = i.repo
JOIN all_attrs a ON a.prod_ident = p.ident AND a.repo = i.repo
WHERE i.repo = 'capture' AND a.prod_spec_char_ident = 'subscriber_id' AND a.val IS NOT NULL
