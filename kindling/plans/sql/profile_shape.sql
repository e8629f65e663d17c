SELECT
  CAST(count(*) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'incident_feed') AS INTEGER) AS column_count
FROM incident_feed
