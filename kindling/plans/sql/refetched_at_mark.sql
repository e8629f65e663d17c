WITH mark AS (
  SELECT max(data_loaded_at) AS m, date_trunc('second', max(data_loaded_at)) AS c FROM incidents_current
),
feed AS (
  SELECT
    fetch_id, page_no, row_in_page, id,
    CASE WHEN regexp_full_match(data_loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(data_loaded_at, 'T', ' ') AS TIMESTAMP) END AS data_loaded_at
  FROM incident_feed
)
SELECT fetch_id, page_no, row_in_page, id, data_loaded_at
FROM feed
WHERE data_loaded_at > (SELECT c FROM mark) AND data_loaded_at <= (SELECT m FROM mark)
