WITH feed AS (
  SELECT
    fetch_id, page_no, row_in_page, id,
    CASE WHEN regexp_full_match(alarm_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS alarm_dttm,
    CASE WHEN regexp_full_match(arrival_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS arrival_dttm
  FROM incident_feed
)
SELECT
  fetch_id, page_no, row_in_page, id, alarm_dttm, arrival_dttm,
  CAST((epoch_us(alarm_dttm) - epoch_us(arrival_dttm)) // 1000000 AS BIGINT) AS seconds_early
FROM feed
WHERE arrival_dttm < alarm_dttm
