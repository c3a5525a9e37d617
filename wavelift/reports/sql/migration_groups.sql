-- Every party is paired with all that it reaches, which only small data allows.
WITH RECURSIVE ties AS (
    SELECT DISTINCT subscriber_id, ref_party_ident AS party
    FROM carriers JOIN roles USING (prod_ident)
    WHERE involve_role IN ('customer', 'payer') AND subscriber_id IS NOT NULL AND party IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.party, b.party AS other FROM ties a JOIN ties b USING (subscriber_id)
),
reach AS (
    SELECT party, other FROM neighbours
    UNION
    SELECT reach.party, neighbours.other FROM reach JOIN neighbours ON neighbours.party = reach.other
),
labels AS (
    SELECT reach.party, min(first_subscriber) AS group_id
    FROM reach
    JOIN (SELECT party, min(subscriber_id) AS first_subscriber FROM ties GROUP BY 1) firsts
        ON firsts.party = other
    GROUP BY 1
),
members AS (
    SELECT subscriber_id, coalesce(min(group_id), subscriber_id) AS group_id
    FROM carriers
    LEFT JOIN ties USING (subscriber_id)
    LEFT JOIN labels USING (party)
    WHERE subscriber_id IS NOT NULL
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
