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
batch AS (
  SELECT * FROM typed
  WHERE id IS NOT NULL AND ((SELECT c FROM mark) IS NULL OR data_loaded_at > (SELECT c FROM mark))
),
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC, page_no DESC, row_in_page DESC) AS r
    FROM batch
  ) WHERE r = 1
),
before_rows AS (
  SELECT id, incident_date, supervisor_district, neighborhood_district, battalion, estimated_property_loss
  FROM incidents_current
),
after_rows AS (
  SELECT * FROM before_rows AS t WHERE NOT EXISTS (SELECT 1 FROM latest WHERE latest.id = t.id)
  UNION ALL
  SELECT id, incident_date, supervisor_district, neighborhood_district, battalion, estimated_property_loss FROM latest
),
before_agg AS (
  SELECT CAST(date_trunc('month', incident_date) AS TIMESTAMP) AS month, supervisor_district, neighborhood_district,
         battalion, count(*) AS n, sum(estimated_property_loss) AS loss
  FROM before_rows GROUP BY ALL
),
after_agg AS (
  SELECT CAST(date_trunc('month', incident_date) AS TIMESTAMP) AS month, supervisor_district, neighborhood_district,
         battalion, count(*) AS n, sum(estimated_property_loss) AS loss
  FROM after_rows GROUP BY ALL
)
SELECT
  coalesce(b.month, a.month) AS month,
  coalesce(b.supervisor_district, a.supervisor_district) AS supervisor_district,
  coalesce(b.neighborhood_district, a.neighborhood_district) AS neighborhood_district,
  coalesce(b.battalion, a.battalion) AS battalion,
  CAST(coalesce(b.n, 0) AS BIGINT) AS old_incidents,
  CAST(coalesce(a.n, 0) AS BIGINT) AS new_incidents,
  CAST(b.loss AS DECIMAL(28, 2)) AS old_property_loss,
  CAST(a.loss AS DECIMAL(28, 2)) AS new_property_loss
FROM before_agg AS b
FULL OUTER JOIN after_agg AS a
  ON b.month IS NOT DISTINCT FROM a.month
 AND b.supervisor_district IS NOT DISTINCT FROM a.supervisor_district
 AND b.neighborhood_district IS NOT DISTINCT FROM a.neighborhood_district
 AND b.battalion IS NOT DISTINCT FROM a.battalion
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0) OR b.loss IS DISTINCT FROM a.loss
