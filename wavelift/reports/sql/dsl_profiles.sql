SELECT c.subscriber_id, profile.val AS tariff,
       if(profile.val LIKE 'DSLA%', 'ADSL', 'VDSL') AS technology
FROM installed_attrs profile
JOIN installed line ON line.ident = profile.prod_ident
JOIN installed access ON access.ident = line.parent_ident
JOIN carriers c ON c.prod_ident = access.parent_ident
WHERE profile.attr = 'mmo_profile' AND left(profile.val, 4) IN ('DSLA', 'DSLV')
  AND access.status = 'active'
