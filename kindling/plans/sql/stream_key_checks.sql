WITH per_id AS (
  SELECT id, count(*) AS n FROM incident_feed GROUP BY id
)
SELECT
  CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
  CAST(coalesce(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_id_rows,
  CAST(count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_id_values
FROM per_id
