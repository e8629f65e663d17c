WITH columns_of AS (
  SELECT
    column_name,
    CAST(ordinal_position AS INTEGER) AS position,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                   ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name = 'incident_feed'
),
long AS (
  UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM incident_feed)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
counts AS (
  SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value
),
per_column AS (
  SELECT column_name, sum(n) AS non_null_count, count(*) AS distinct_count FROM counts GROUP BY column_name
),
top AS (
  SELECT column_name, value AS top_value, n AS top_count FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS r FROM counts
  ) WHERE r = 1
)
SELECT
  c.position,
  c.column_name,
  c.data_type,
  CAST((SELECT count(*) FROM incident_feed) AS BIGINT) AS row_count,
  CAST(coalesce(p.non_null_count, 0) AS BIGINT) AS non_null_count,
  CAST(coalesce(p.distinct_count, 0) AS BIGINT) AS distinct_count,
  t.top_value,
  CAST(t.top_count AS BIGINT) AS top_count
FROM columns_of AS c
LEFT JOIN per_column AS p USING (column_name)
LEFT JOIN top AS t USING (column_name)
