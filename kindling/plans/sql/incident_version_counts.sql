WITH feed AS (
  SELECT
    CASE WHEN id IN ('', 'NaN') THEN NULL ELSE id END AS id,
    fetch_id,
    CASE WHEN regexp_full_match(data_loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(data_loaded_at, 'T', ' ') AS TIMESTAMP) END AS loaded
  FROM incident_feed
)
SELECT
  id,
  CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT fetch_id) AS BIGINT) AS distinct_fetches,
  min(fetch_id) AS first_fetch_id,
  max(fetch_id) AS last_fetch_id,
  min(loaded) AS first_loaded,
  max(loaded) AS last_loaded
FROM feed
WHERE id IS NOT NULL
GROUP BY id
