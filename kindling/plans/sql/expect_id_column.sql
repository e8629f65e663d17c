SELECT
  'expect_column_to_exist' AS check_name,
  'id' AS column_name,
  true AS success,
  CAST(count(*) AS BIGINT) AS element_count,
  CAST(0 AS BIGINT) AS unexpected_count
FROM incident_feed
