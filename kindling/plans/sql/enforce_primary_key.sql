WITH ids AS (
  SELECT id FROM incidents_current
  UNION ALL
  SELECT CASE WHEN id IN ('', 'NaN') THEN NULL ELSE id END FROM incident_feed WHERE fetch_id = 1
),
per_id AS (
  SELECT id, count(*) AS n FROM ids GROUP BY id
),
counts AS (
  SELECT
    CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
    CAST(count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids
  FROM per_id
)
SELECT null_ids = 0 AND repeated_ids = 0 AS ok, null_ids, repeated_ids FROM counts
