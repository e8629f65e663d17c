WITH exps AS (
  SELECT
    suite_name,
    CAST(unnest(generate_series(1, len(expectations))) AS INTEGER) AS position,
    unnest(expectations) AS e
  FROM check_suites
  WHERE target_table = 'incident_feed' AND len(expectations) > 0
),
flat AS (
  SELECT suite_name, position, e.expectation_type AS check_name, e."column" AS column_name,
         e.min_value AS min_value, e.max_value AS max_value
  FROM exps
),
present_columns AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'incident_feed'
),
feed_text AS (
  SELECT fetch_id AS batch_fetch, COLUMNS(*)::VARCHAR FROM incident_feed
),
unpivoted AS (
  SELECT * FROM feed_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_fetch))))
),
long AS (
  SELECT batch_fetch AS fetch_id, column_name,
         CASE WHEN value IN ('', 'NaN') THEN NULL ELSE value END AS value
  FROM unpivoted
),
counts AS (
  SELECT fetch_id, column_name, value, count(*) AS n FROM long GROUP BY ALL
),
fetches AS (
  SELECT fetch_id, count(*) AS rows FROM incident_feed GROUP BY fetch_id
),
stats AS (
  SELECT
    f.fetch_id, x.suite_name, x.position, x.check_name, x.column_name, f.rows,
    x.column_name IN (SELECT column_name FROM present_columns) AS present,
    CASE x.check_name
      WHEN 'expect_column_values_to_not_be_null' THEN (
        SELECT coalesce(sum(c.n), 0) FROM counts AS c
        WHERE c.fetch_id = f.fetch_id AND c.column_name = x.column_name AND c.value IS NULL)
      WHEN 'expect_column_values_to_be_unique' THEN (
        SELECT coalesce(sum(c.n), 0) FROM counts AS c
        WHERE c.fetch_id = f.fetch_id AND c.column_name = x.column_name AND c.value IS NOT NULL AND c.n > 1)
      WHEN 'expect_column_values_to_be_between' THEN (
        SELECT coalesce(sum(c.n), 0) FROM counts AS c
        WHERE c.fetch_id = f.fetch_id AND c.column_name = x.column_name AND c.value IS NOT NULL
          AND (TRY_CAST(c.value AS DOUBLE) IS NULL
               OR TRY_CAST(c.value AS DOUBLE) < x.min_value
               OR TRY_CAST(c.value AS DOUBLE) > x.max_value))
      WHEN 'expect_column_to_exist' THEN 0
    END AS unexpected
  FROM fetches AS f
  CROSS JOIN flat AS x
)
SELECT
  fetch_id,
  suite_name,
  position,
  check_name,
  column_name,
  CASE
    WHEN check_name NOT IN ('expect_column_to_exist', 'expect_column_values_to_not_be_null',
                            'expect_column_values_to_be_unique', 'expect_column_values_to_be_between') THEN NULL
    WHEN NOT present THEN false
    ELSE unexpected = 0
  END AS success,
  CAST(rows AS BIGINT) AS element_count,
  CASE
    WHEN check_name NOT IN ('expect_column_to_exist', 'expect_column_values_to_not_be_null',
                            'expect_column_values_to_be_unique', 'expect_column_values_to_be_between') THEN NULL
    WHEN NOT present THEN NULL
    ELSE CAST(unexpected AS BIGINT)
  END AS unexpected_count
FROM stats
