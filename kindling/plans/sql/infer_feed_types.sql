WITH text_columns AS (
  SELECT
    column_name,
    CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position
  FROM information_schema.columns
  WHERE table_name = 'incident_feed' AND column_name NOT IN ('fetch_id', 'page_no', 'row_in_page')
),
cells AS (
  SELECT * FROM (SELECT COLUMNS(* EXCLUDE (fetch_id, page_no, row_in_page)) FROM incident_feed)
  UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
seen AS (
  SELECT column_name, value FROM cells WHERE value IS NOT NULL AND value <> ''
),
tests AS (
  SELECT
    column_name,
    count(*) AS values_seen,
    bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS is_int,
    bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_bigint,
    bool_and(value = 'NaN' OR regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS is_double,
    bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) AS is_timestamp
  FROM seen
  GROUP BY column_name
)
SELECT
  c.position,
  c.column_name,
  CASE
    WHEN t.values_seen IS NULL THEN 'string'
    WHEN t.is_int THEN 'int'
    WHEN t.is_bigint THEN 'bigint'
    WHEN t.is_double THEN 'double'
    WHEN t.is_timestamp THEN 'timestamp'
    ELSE 'string'
  END AS inferred_type,
  CAST(coalesce(t.values_seen, 0) AS BIGINT) AS values_seen
FROM text_columns AS c
LEFT JOIN tests AS t USING (column_name)
ORDER BY c.position
