WITH columns_of AS (
  SELECT
    CAST(ordinal_position AS INTEGER) AS position,
    column_name,
    CASE
      WHEN data_type = 'VARCHAR' THEN 'string'
      WHEN data_type = 'INTEGER' THEN 'int'
      WHEN data_type = 'BIGINT' THEN 'bigint'
      WHEN data_type LIKE 'DECIMAL(%' THEN lower(replace(data_type, ' ', ''))
      WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(data_type)
    END AS data_type
  FROM information_schema.columns
  WHERE table_name = 'incidents_current'
),
cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents_current)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT c.position, c.column_name, c.data_type, CAST(count(cells.value) AS BIGINT) AS non_null_count
FROM columns_of AS c
LEFT JOIN cells USING (column_name)
GROUP BY c.position, c.column_name, c.data_type
