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
SELECT neighborhood_district FROM aggregate
WHERE trim(neighborhood_district, ' ') = ''
