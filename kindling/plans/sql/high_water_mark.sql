SELECT
  max(data_loaded_at) AS last_loaded,
  strftime(max(data_loaded_at), '%Y-%m-%dT%H:%M:%S') AS mark_text
FROM incidents_current
