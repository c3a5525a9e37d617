WITH RECURSIVE links AS (SELECT DISTINCT ident, parent_ident, status FROM installed),
climbs AS (
    SELECT ident AS line_ident, val AS tariff, parent_ident AS above, [ident] AS path
    FROM installed_attrs JOIN links ON ident = prod_ident
    WHERE attr = 'mmo_profile' AND left(val, 4) IN ('DSLA', 'DSLV')
    UNION
    SELECT line_ident, tariff, parent_ident, list_append(path, ident)
    FROM climbs JOIN links ON ident = above
    WHERE status = 'active' AND NOT list_contains(path, ident)
)
SELECT subscriber_id, line_ident, tariff, if(tariff LIKE 'DSLA%', 'ADSL', 'VDSL') AS technology,
       min(len(path)) AS depth
FROM climbs JOIN carriers ON prod_ident = above
WHERE subscriber_id IS NOT NULL
GROUP BY ALL
