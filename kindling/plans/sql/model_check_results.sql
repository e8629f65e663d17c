WITH staging AS (
  SELECT * EXCLUDE (rank_in_key) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS FIRST) AS rank_in_key
    FROM incidents_current
  ) WHERE rank_in_key = 1
),
aggregate AS (
  SELECT
    CAST(date_trunc('month', incident_date) AS TIMESTAMP) AS month,
    supervisor_district,
    neighborhood_district,
    battalion,
    CAST(count(*) AS BIGINT) AS total_incidents,
    CAST(sum(estimated_property_loss) AS DECIMAL(28, 2)) AS total_property_loss,
    CAST(sum(fire_fatalities) AS BIGINT) AS total_fire_fatalities
  FROM staging
  GROUP BY ALL
)
SELECT 'unique' AS check_name, 'incidents_current' AS model, 'id' AS column_name, failing_rows, failing_rows = 0 AS success
FROM (SELECT CAST(count(*) AS BIGINT) AS failing_rows FROM (SELECT id FROM incidents_current WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null', 'incidents_current', 'id', failing_rows, failing_rows = 0
FROM (SELECT CAST(count(*) AS BIGINT) AS failing_rows FROM incidents_current WHERE id IS NULL)
UNION ALL
SELECT 'string_not_empty', 'monthly_aggregate', 'neighborhood_district', failing_rows, failing_rows = 0
FROM (SELECT CAST(count(*) AS BIGINT) AS failing_rows FROM aggregate WHERE trim(neighborhood_district, ' ') = '')
UNION ALL
SELECT 'negative_incidents', 'monthly_aggregate', 'total_incidents', failing_rows, failing_rows = 0
FROM (SELECT CAST(count(*) AS BIGINT) AS failing_rows FROM aggregate WHERE total_incidents < 0)
