WITH per_id AS (
  SELECT id, count(*) AS n FROM incident_feed WHERE id IS NOT NULL GROUP BY id
),
repeated AS (
  SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS unexpected FROM per_id
)
SELECT
  'expect_column_values_to_be_unique' AS check_name,
  'id' AS column_name,
  (SELECT unexpected FROM repeated) = 0 AS success,
  CAST(count(*) AS BIGINT) AS element_count,
  (SELECT unexpected FROM repeated) AS unexpected_count
FROM incident_feed
