WITH per_name AS (
    SELECT prod_ident, attr, count(*) AS n, if(count(DISTINCT val) = 1, min(val), NULL) AS val
    FROM installed_attrs
    GROUP BY prod_ident, attr
)
SELECT prod_ident, min(val) FILTER (attr = 'subscriber_id') AS subscriber_id,
       min(val) FILTER (attr = 'installation_address') AS installation_address,
       min(val) FILTER (attr = 'mmo_profile') AS mmo_profile,
       count(*) FILTER (attr = 'oss_provisioning') > 0 AS provisioned,
       coalesce(sum(n), 0)::BIGINT AS attr_rows, count(attr) FILTER (n > 1) AS repeated_names
FROM (SELECT DISTINCT ident AS prod_ident FROM installed WHERE ident IS NOT NULL)
LEFT JOIN per_name USING (prod_ident)
GROUP BY 1
