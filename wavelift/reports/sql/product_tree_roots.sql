WITH RECURSIVE nodes AS (
    SELECT ident, min(parent_ident) AS parent FROM installed WHERE ident IS NOT NULL GROUP BY 1
),
reached AS (
    SELECT ident, if(parent IS NULL, 'rooted', 'orphaned') AS outcome, ident AS top_ident,
           0::BIGINT AS depth
    FROM nodes
    WHERE parent IS NULL OR parent NOT IN (SELECT ident FROM nodes)
    UNION ALL
    SELECT nodes.ident, outcome, top_ident, depth + 1 FROM nodes JOIN reached ON parent = reached.ident
)
SELECT ident AS prod_ident, coalesce(outcome, 'cyclic') AS outcome, top_ident, depth
FROM nodes LEFT JOIN reached USING (ident)
