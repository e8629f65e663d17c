SELECT id, CAST(count(*) AS BIGINT) AS n_records
FROM incident_feed
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
