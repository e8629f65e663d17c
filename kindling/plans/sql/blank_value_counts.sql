WITH text_columns AS (
  SELECT column_name FROM information_schema.columns
  WHERE table_name = 'incidents_current' AND data_type = 'VARCHAR'
),
cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents_current)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT t.column_name, CAST(count(*) FILTER (WHERE trim(cells.value, ' ') = '') AS BIGINT) AS blank_count
FROM text_columns AS t
LEFT JOIN cells USING (column_name)
GROUP BY t.column_name
