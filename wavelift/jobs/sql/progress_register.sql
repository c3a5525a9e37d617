SELECT * FROM ledger
UNION ALL
SELECT subscriber_id, 'N', 'N', 'N', 'N', NULL
FROM (SELECT subscriber_id FROM listed UNION ALL SELECT subscriber_id FROM $whitelist_candidates)
ANTI JOIN ledger USING (subscriber_id)
