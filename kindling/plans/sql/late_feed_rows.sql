WITH feed AS (
  SELECT
    fetch_id, page_no, row_in_page, id,
    CASE WHEN regexp_full_match(data_loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(data_loaded_at, 'T', ' ') AS TIMESTAMP) END AS loaded
  FROM incident_feed
),
per_fetch AS (
  SELECT fetch_id, max(loaded) AS fetch_max FROM feed GROUP BY fetch_id
),
earlier_stamps AS (
  SELECT fetch_id,
         max(fetch_max) OVER (ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM per_fetch
)
SELECT
  feed.fetch_id, page_no, row_in_page, id,
  loaded AS data_loaded_at,
  CAST((epoch_us(earlier_max) - epoch_us(loaded)) // 1000 AS BIGINT) AS lag_ms
FROM feed
JOIN earlier_stamps USING (fetch_id)
WHERE loaded < earlier_max
