SELECT max(data_loaded_at) IS NULL AS first_load, max(data_loaded_at) AS last_updated
FROM incidents_current
