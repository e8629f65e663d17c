WITH per_id AS (
  SELECT fetch_id, id, count(*) AS n FROM incident_feed GROUP BY fetch_id, id
),
ids AS (
  SELECT
    fetch_id,
    CAST(sum(n) AS BIGINT) AS rows,
    CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
    CAST(count(*) FILTER (WHERE id IS NOT NULL) AS BIGINT) AS distinct_ids,
    CAST(coalesce(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_id_rows
  FROM per_id
  GROUP BY fetch_id
),
positions AS (
  SELECT fetch_id, CAST(count(*) AS BIGINT) AS distinct_positions
  FROM (SELECT DISTINCT fetch_id, page_no, row_in_page FROM incident_feed)
  GROUP BY fetch_id
),
stamps AS (
  SELECT fetch_id, data_loaded_at AS loaded_at
  FROM (
    SELECT fetch_id, data_loaded_at,
           row_number() OVER (PARTITION BY fetch_id ORDER BY count(*) DESC, data_loaded_at ASC) AS r
    FROM incident_feed
    WHERE data_loaded_at IS NOT NULL
    GROUP BY fetch_id, data_loaded_at
  )
  WHERE r = 1
)
SELECT ids.fetch_id, rows, distinct_positions, null_ids, distinct_ids, repeated_id_rows, loaded_at
FROM ids
LEFT JOIN positions USING (fetch_id)
LEFT JOIN stamps USING (fetch_id)
