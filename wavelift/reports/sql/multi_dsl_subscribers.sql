SELECT subscriber_id, count(*) AS profile_rows, count(DISTINCT tariff) AS distinct_tariffs
FROM $dsl_profiles
WHERE subscriber_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
