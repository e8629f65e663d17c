WITH batch AS (
  SELECT column_name FROM information_schema.columns
  WHERE table_name = 'incident_feed' AND column_name NOT IN ('fetch_id', 'page_no', 'row_in_page')
),
declared AS (
  SELECT DISTINCT column_name FROM target_columns WHERE table_name = 'raw.fire_incidents'
)
SELECT
  coalesce(batch.column_name, declared.column_name) AS column_name,
  batch.column_name IS NOT NULL AS in_batch,
  declared.column_name IS NOT NULL AS in_table,
  CASE
    WHEN batch.column_name IS NOT NULL AND declared.column_name IS NOT NULL THEN 'match'
    WHEN declared.column_name IS NOT NULL THEN 'missing_in_batch'
    ELSE 'unknown_in_batch'
  END AS status
FROM batch
FULL OUTER JOIN declared ON batch.column_name = declared.column_name
