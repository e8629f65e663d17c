WITH mark AS (
  SELECT date_trunc('second', max(data_loaded_at)) AS c FROM incidents_current
),
typed AS (
  SELECT
    fetch_id, page_no, row_in_page,
    CASE WHEN id IN ('', 'NaN') THEN NULL ELSE id END AS id,
    CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(incident_date, 'T', ' ') AS TIMESTAMP) END AS incident_date,
    CASE WHEN regexp_full_match(supervisor_district, '[+-]?[0-9]+([.]0+)?')
         THEN TRY_CAST(regexp_extract(supervisor_district, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS supervisor_district,
    CASE WHEN neighborhood_district IN ('', 'NaN') THEN NULL ELSE neighborhood_district END AS neighborhood_district,
    CASE WHEN battalion IN ('', 'NaN') THEN NULL ELSE battalion END AS battalion,
    CASE WHEN regexp_full_match(estimated_property_loss, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(estimated_property_loss AS DECIMAL(18, 2)) END AS estimated_property_loss,
    CASE WHEN regexp_full_match(fire_fatalities, '[+-]?[0-9]+([.]0+)?')
         THEN TRY_CAST(regexp_extract(fire_fatalities, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS fire_fatalities,
    CASE WHEN regexp_full_match(data_loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(data_loaded_at, 'T', ' ') AS TIMESTAMP) END AS data_loaded_at
  FROM incident_feed
),
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY data_loaded_at DESC NULLS FIRST, fetch_id DESC, page_no DESC, row_in_page DESC) AS r
    FROM typed WHERE id IS NOT NULL
  ) WHERE r = 1
),
aggregate AS (
  SELECT
    CAST(date_trunc('month', incident_date) AS TIMESTAMP) AS month,
    supervisor_district, neighborhood_district, battalion,
    CAST(count(*) AS BIGINT) AS total_incidents,
    CAST(sum(estimated_property_loss) AS DECIMAL(28, 2)) AS total_property_loss,
    CAST(sum(fire_fatalities) AS BIGINT) AS total_fire_fatalities
  FROM latest
  GROUP BY ALL
)
SELECT * FROM aggregate
WHERE neighborhood_district NOT IN ('Treasure Island')
ORDER BY month DESC NULLS FIRST, supervisor_district ASC NULLS LAST, battalion ASC NULLS LAST,
  neighborhood_district ASC NULLS LAST
