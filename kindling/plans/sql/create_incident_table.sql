SELECT
  CAST(position AS INTEGER) AS position,
  column_name,
  CASE data_type
    WHEN 'TEXT' THEN 'string'
    WHEN 'INTEGER' THEN 'int'
    WHEN 'NUMERIC' THEN 'decimal(18,2)'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
  END AS column_type,
  coalesce(is_nullable, true) AS nullable,
  column_default IS NOT NULL AS has_default
FROM target_columns
WHERE table_name = 'raw.fire_incidents'
ORDER BY position
