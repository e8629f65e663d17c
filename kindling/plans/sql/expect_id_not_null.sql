SELECT
  'expect_column_values_to_not_be_null' AS check_name,
  'id' AS column_name,
  count(*) FILTER (WHERE id IS NULL) = 0 AS success,
  CAST(count(*) AS BIGINT) AS element_count,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS unexpected_count
FROM incident_feed
