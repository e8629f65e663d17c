WITH mark AS (
  SELECT date_trunc('second', max(data_loaded_at)) AS c FROM incidents_current
),
typed AS (
  SELECT
    fetch_id, page_no, row_in_page,
    CASE WHEN incident_number IN ('', 'NaN') THEN NULL ELSE incident_number END AS incident_number,
    CASE WHEN regexp_full_match(CASE WHEN exposure_number IN ('', 'NaN') THEN NULL ELSE exposure_number END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN exposure_number IN ('', 'NaN') THEN NULL ELSE exposure_number END, '.', 1) AS INTEGER) END AS exposure_number,
    CASE WHEN id IN ('', 'NaN') THEN NULL ELSE id END AS id,
    CASE WHEN address IN ('', 'NaN') THEN NULL ELSE address END AS address,
    CASE WHEN regexp_full_match(CASE WHEN incident_date IN ('', 'NaN') THEN NULL ELSE incident_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN incident_date IN ('', 'NaN') THEN NULL ELSE incident_date END, 'T', ' ') AS TIMESTAMP) END AS incident_date,
    CASE WHEN call_number IN ('', 'NaN') THEN NULL ELSE call_number END AS call_number,
    CASE WHEN regexp_full_match(CASE WHEN alarm_dttm IN ('', 'NaN') THEN NULL ELSE alarm_dttm END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN alarm_dttm IN ('', 'NaN') THEN NULL ELSE alarm_dttm END, 'T', ' ') AS TIMESTAMP) END AS alarm_dttm,
    CASE WHEN regexp_full_match(CASE WHEN arrival_dttm IN ('', 'NaN') THEN NULL ELSE arrival_dttm END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN arrival_dttm IN ('', 'NaN') THEN NULL ELSE arrival_dttm END, 'T', ' ') AS TIMESTAMP) END AS arrival_dttm,
    CASE WHEN regexp_full_match(CASE WHEN close_dttm IN ('', 'NaN') THEN NULL ELSE close_dttm END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN close_dttm IN ('', 'NaN') THEN NULL ELSE close_dttm END, 'T', ' ') AS TIMESTAMP) END AS close_dttm,
    CASE WHEN city IN ('', 'NaN') THEN NULL ELSE city END AS city,
    CASE WHEN zipcode IN ('', 'NaN') THEN NULL ELSE zipcode END AS zipcode,
    CASE WHEN battalion IN ('', 'NaN') THEN NULL ELSE battalion END AS battalion,
    CASE WHEN station_area IN ('', 'NaN') THEN NULL ELSE station_area END AS station_area,
    CASE WHEN box IN ('', 'NaN') THEN NULL ELSE box END AS box,
    CASE WHEN regexp_full_match(CASE WHEN suppression_units IN ('', 'NaN') THEN NULL ELSE suppression_units END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN suppression_units IN ('', 'NaN') THEN NULL ELSE suppression_units END, '.', 1) AS INTEGER) END AS suppression_units,
    CASE WHEN regexp_full_match(CASE WHEN suppression_personnel IN ('', 'NaN') THEN NULL ELSE suppression_personnel END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN suppression_personnel IN ('', 'NaN') THEN NULL ELSE suppression_personnel END, '.', 1) AS INTEGER) END AS suppression_personnel,
    CASE WHEN regexp_full_match(CASE WHEN ems_units IN ('', 'NaN') THEN NULL ELSE ems_units END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN ems_units IN ('', 'NaN') THEN NULL ELSE ems_units END, '.', 1) AS INTEGER) END AS ems_units,
    CASE WHEN regexp_full_match(CASE WHEN ems_personnel IN ('', 'NaN') THEN NULL ELSE ems_personnel END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN ems_personnel IN ('', 'NaN') THEN NULL ELSE ems_personnel END, '.', 1) AS INTEGER) END AS ems_personnel,
    CASE WHEN regexp_full_match(CASE WHEN other_units IN ('', 'NaN') THEN NULL ELSE other_units END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN other_units IN ('', 'NaN') THEN NULL ELSE other_units END, '.', 1) AS INTEGER) END AS other_units,
    CASE WHEN regexp_full_match(CASE WHEN other_personnel IN ('', 'NaN') THEN NULL ELSE other_personnel END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN other_personnel IN ('', 'NaN') THEN NULL ELSE other_personnel END, '.', 1) AS INTEGER) END AS other_personnel,
    CASE WHEN first_unit_on_scene IN ('', 'NaN') THEN NULL ELSE first_unit_on_scene END AS first_unit_on_scene,
    CASE WHEN regexp_full_match(CASE WHEN estimated_property_loss IN ('', 'NaN') THEN NULL ELSE estimated_property_loss END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(CASE WHEN estimated_property_loss IN ('', 'NaN') THEN NULL ELSE estimated_property_loss END AS DECIMAL(18, 2)) END AS estimated_property_loss,
    CASE WHEN regexp_full_match(CASE WHEN estimated_contents_loss IN ('', 'NaN') THEN NULL ELSE estimated_contents_loss END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(CASE WHEN estimated_contents_loss IN ('', 'NaN') THEN NULL ELSE estimated_contents_loss END AS DECIMAL(18, 2)) END AS estimated_contents_loss,
    CASE WHEN regexp_full_match(CASE WHEN fire_fatalities IN ('', 'NaN') THEN NULL ELSE fire_fatalities END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN fire_fatalities IN ('', 'NaN') THEN NULL ELSE fire_fatalities END, '.', 1) AS INTEGER) END AS fire_fatalities,
    CASE WHEN regexp_full_match(CASE WHEN fire_injuries IN ('', 'NaN') THEN NULL ELSE fire_injuries END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN fire_injuries IN ('', 'NaN') THEN NULL ELSE fire_injuries END, '.', 1) AS INTEGER) END AS fire_injuries,
    CASE WHEN regexp_full_match(CASE WHEN civilian_fatalities IN ('', 'NaN') THEN NULL ELSE civilian_fatalities END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN civilian_fatalities IN ('', 'NaN') THEN NULL ELSE civilian_fatalities END, '.', 1) AS INTEGER) END AS civilian_fatalities,
    CASE WHEN regexp_full_match(CASE WHEN civilian_injuries IN ('', 'NaN') THEN NULL ELSE civilian_injuries END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN civilian_injuries IN ('', 'NaN') THEN NULL ELSE civilian_injuries END, '.', 1) AS INTEGER) END AS civilian_injuries,
    CASE WHEN regexp_full_match(CASE WHEN number_of_alarms IN ('', 'NaN') THEN NULL ELSE number_of_alarms END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_alarms IN ('', 'NaN') THEN NULL ELSE number_of_alarms END, '.', 1) AS INTEGER) END AS number_of_alarms,
    CASE WHEN primary_situation IN ('', 'NaN') THEN NULL ELSE primary_situation END AS primary_situation,
    CASE WHEN mutual_aid IN ('', 'NaN') THEN NULL ELSE mutual_aid END AS mutual_aid,
    CASE WHEN action_taken_primary IN ('', 'NaN') THEN NULL ELSE action_taken_primary END AS action_taken_primary,
    CASE WHEN action_taken_secondary IN ('', 'NaN') THEN NULL ELSE action_taken_secondary END AS action_taken_secondary,
    CASE WHEN action_taken_other IN ('', 'NaN') THEN NULL ELSE action_taken_other END AS action_taken_other,
    CASE WHEN detector_alerted_occupants IN ('', 'NaN') THEN NULL ELSE detector_alerted_occupants END AS detector_alerted_occupants,
    CASE WHEN property_use IN ('', 'NaN') THEN NULL ELSE property_use END AS property_use,
    CASE WHEN area_of_fire_origin IN ('', 'NaN') THEN NULL ELSE area_of_fire_origin END AS area_of_fire_origin,
    CASE WHEN ignition_cause IN ('', 'NaN') THEN NULL ELSE ignition_cause END AS ignition_cause,
    CASE WHEN ignition_factor_primary IN ('', 'NaN') THEN NULL ELSE ignition_factor_primary END AS ignition_factor_primary,
    CASE WHEN ignition_factor_secondary IN ('', 'NaN') THEN NULL ELSE ignition_factor_secondary END AS ignition_factor_secondary,
    CASE WHEN heat_source IN ('', 'NaN') THEN NULL ELSE heat_source END AS heat_source,
    CASE WHEN item_first_ignited IN ('', 'NaN') THEN NULL ELSE item_first_ignited END AS item_first_ignited,
    CASE WHEN human_factors_associated_with_ignition IN ('', 'NaN') THEN NULL ELSE human_factors_associated_with_ignition END AS human_factors_associated_with_ignition,
    CASE WHEN structure_type IN ('', 'NaN') THEN NULL ELSE structure_type END AS structure_type,
    CASE WHEN structure_status IN ('', 'NaN') THEN NULL ELSE structure_status END AS structure_status,
    CASE WHEN floor_of_fire_origin IN ('', 'NaN') THEN NULL ELSE floor_of_fire_origin END AS floor_of_fire_origin,
    CASE WHEN fire_spread IN ('', 'NaN') THEN NULL ELSE fire_spread END AS fire_spread,
    CASE WHEN no_flame_spread IN ('', 'NaN') THEN NULL ELSE no_flame_spread END AS no_flame_spread,
    CASE WHEN regexp_full_match(CASE WHEN number_of_floors_with_minimum_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_minimum_damage END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_floors_with_minimum_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_minimum_damage END, '.', 1) AS INTEGER) END AS number_of_floors_with_minimum_damage,
    CASE WHEN regexp_full_match(CASE WHEN number_of_floors_with_significant_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_significant_damage END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_floors_with_significant_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_significant_damage END, '.', 1) AS INTEGER) END AS number_of_floors_with_significant_damage,
    CASE WHEN regexp_full_match(CASE WHEN number_of_floors_with_heavy_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_heavy_damage END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_floors_with_heavy_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_heavy_damage END, '.', 1) AS INTEGER) END AS number_of_floors_with_heavy_damage,
    CASE WHEN regexp_full_match(CASE WHEN number_of_floors_with_extreme_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_extreme_damage END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_floors_with_extreme_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_extreme_damage END, '.', 1) AS INTEGER) END AS number_of_floors_with_extreme_damage,
    CASE WHEN detectors_present IN ('', 'NaN') THEN NULL ELSE detectors_present END AS detectors_present,
    CASE WHEN detector_type IN ('', 'NaN') THEN NULL ELSE detector_type END AS detector_type,
    CASE WHEN detector_operation IN ('', 'NaN') THEN NULL ELSE detector_operation END AS detector_operation,
    CASE WHEN detector_effectiveness IN ('', 'NaN') THEN NULL ELSE detector_effectiveness END AS detector_effectiveness,
    CASE WHEN detector_failure_reason IN ('', 'NaN') THEN NULL ELSE detector_failure_reason END AS detector_failure_reason,
    CASE WHEN automatic_extinguishing_system_present IN ('', 'NaN') THEN NULL ELSE automatic_extinguishing_system_present END AS automatic_extinguishing_system_present,
    CASE WHEN automatic_extinguishing_sytem_type IN ('', 'NaN') THEN NULL ELSE automatic_extinguishing_sytem_type END AS automatic_extinguishing_sytem_type,
    CASE WHEN automatic_extinguishing_sytem_perfomance IN ('', 'NaN') THEN NULL ELSE automatic_extinguishing_sytem_perfomance END AS automatic_extinguishing_sytem_perfomance,
    CASE WHEN automatic_extinguishing_sytem_failure_reason IN ('', 'NaN') THEN NULL ELSE automatic_extinguishing_sytem_failure_reason END AS automatic_extinguishing_sytem_failure_reason,
    CASE WHEN regexp_full_match(CASE WHEN number_of_sprinkler_heads_operating IN ('', 'NaN') THEN NULL ELSE number_of_sprinkler_heads_operating END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN number_of_sprinkler_heads_operating IN ('', 'NaN') THEN NULL ELSE number_of_sprinkler_heads_operating END, '.', 1) AS INTEGER) END AS number_of_sprinkler_heads_operating,
    CASE WHEN regexp_full_match(CASE WHEN supervisor_district IN ('', 'NaN') THEN NULL ELSE supervisor_district END, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(CASE WHEN supervisor_district IN ('', 'NaN') THEN NULL ELSE supervisor_district END, '.', 1) AS INTEGER) END AS supervisor_district,
    CASE WHEN neighborhood_district IN ('', 'NaN') THEN NULL ELSE neighborhood_district END AS neighborhood_district,
    CASE WHEN point IN ('', 'NaN') THEN NULL ELSE point END AS point,
    CASE WHEN regexp_full_match(CASE WHEN data_as_of IN ('', 'NaN') THEN NULL ELSE data_as_of END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN data_as_of IN ('', 'NaN') THEN NULL ELSE data_as_of END, 'T', ' ') AS TIMESTAMP) END AS data_as_of,
    CASE WHEN regexp_full_match(CASE WHEN data_loaded_at IN ('', 'NaN') THEN NULL ELSE data_loaded_at END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN data_loaded_at IN ('', 'NaN') THEN NULL ELSE data_loaded_at END, 'T', ' ') AS TIMESTAMP) END AS data_loaded_at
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
compared AS (
  SELECT
    t.id IS NOT NULL AS present,
    (
      b.incident_number IS DISTINCT FROM t.incident_number
      OR b.exposure_number IS DISTINCT FROM t.exposure_number
      OR b.address IS DISTINCT FROM t.address
      OR b.incident_date IS DISTINCT FROM t.incident_date
      OR b.call_number IS DISTINCT FROM t.call_number
      OR b.alarm_dttm IS DISTINCT FROM t.alarm_dttm
      OR b.arrival_dttm IS DISTINCT FROM t.arrival_dttm
      OR b.close_dttm IS DISTINCT FROM t.close_dttm
      OR b.city IS DISTINCT FROM t.city
      OR b.zipcode IS DISTINCT FROM t.zipcode
      OR b.battalion IS DISTINCT FROM t.battalion
      OR b.station_area IS DISTINCT FROM t.station_area
      OR b.box IS DISTINCT FROM t.box
      OR b.suppression_units IS DISTINCT FROM t.suppression_units
      OR b.suppression_personnel IS DISTINCT FROM t.suppression_personnel
      OR b.ems_units IS DISTINCT FROM t.ems_units
      OR b.ems_personnel IS DISTINCT FROM t.ems_personnel
      OR b.other_units IS DISTINCT FROM t.other_units
      OR b.other_personnel IS DISTINCT FROM t.other_personnel
      OR b.first_unit_on_scene IS DISTINCT FROM t.first_unit_on_scene
      OR b.estimated_property_loss IS DISTINCT FROM t.estimated_property_loss
      OR b.estimated_contents_loss IS DISTINCT FROM t.estimated_contents_loss
      OR b.fire_fatalities IS DISTINCT FROM t.fire_fatalities
      OR b.fire_injuries IS DISTINCT FROM t.fire_injuries
      OR b.civilian_fatalities IS DISTINCT FROM t.civilian_fatalities
      OR b.civilian_injuries IS DISTINCT FROM t.civilian_injuries
      OR b.number_of_alarms IS DISTINCT FROM t.number_of_alarms
      OR b.primary_situation IS DISTINCT FROM t.primary_situation
      OR b.mutual_aid IS DISTINCT FROM t.mutual_aid
      OR b.action_taken_primary IS DISTINCT FROM t.action_taken_primary
      OR b.action_taken_secondary IS DISTINCT FROM t.action_taken_secondary
      OR b.action_taken_other IS DISTINCT FROM t.action_taken_other
      OR b.detector_alerted_occupants IS DISTINCT FROM t.detector_alerted_occupants
      OR b.property_use IS DISTINCT FROM t.property_use
      OR b.area_of_fire_origin IS DISTINCT FROM t.area_of_fire_origin
      OR b.ignition_cause IS DISTINCT FROM t.ignition_cause
      OR b.ignition_factor_primary IS DISTINCT FROM t.ignition_factor_primary
      OR b.ignition_factor_secondary IS DISTINCT FROM t.ignition_factor_secondary
      OR b.heat_source IS DISTINCT FROM t.heat_source
      OR b.item_first_ignited IS DISTINCT FROM t.item_first_ignited
      OR b.human_factors_associated_with_ignition IS DISTINCT FROM t.human_factors_associated_with_ignition
      OR b.structure_type IS DISTINCT FROM t.structure_type
      OR b.structure_status IS DISTINCT FROM t.structure_status
      OR b.floor_of_fire_origin IS DISTINCT FROM t.floor_of_fire_origin
      OR b.fire_spread IS DISTINCT FROM t.fire_spread
      OR b.no_flame_spread IS DISTINCT FROM t.no_flame_spread
      OR b.number_of_floors_with_minimum_damage IS DISTINCT FROM t.number_of_floors_with_minimum_damage
      OR b.number_of_floors_with_significant_damage IS DISTINCT FROM t.number_of_floors_with_significant_damage
      OR b.number_of_floors_with_heavy_damage IS DISTINCT FROM t.number_of_floors_with_heavy_damage
      OR b.number_of_floors_with_extreme_damage IS DISTINCT FROM t.number_of_floors_with_extreme_damage
      OR b.detectors_present IS DISTINCT FROM t.detectors_present
      OR b.detector_type IS DISTINCT FROM t.detector_type
      OR b.detector_operation IS DISTINCT FROM t.detector_operation
      OR b.detector_effectiveness IS DISTINCT FROM t.detector_effectiveness
      OR b.detector_failure_reason IS DISTINCT FROM t.detector_failure_reason
      OR b.automatic_extinguishing_system_present IS DISTINCT FROM t.automatic_extinguishing_system_present
      OR b.automatic_extinguishing_sytem_type IS DISTINCT FROM t.automatic_extinguishing_sytem_type
      OR b.automatic_extinguishing_sytem_perfomance IS DISTINCT FROM t.automatic_extinguishing_sytem_perfomance
      OR b.automatic_extinguishing_sytem_failure_reason IS DISTINCT FROM t.automatic_extinguishing_sytem_failure_reason
      OR b.number_of_sprinkler_heads_operating IS DISTINCT FROM t.number_of_sprinkler_heads_operating
      OR b.supervisor_district IS DISTINCT FROM t.supervisor_district
      OR b.neighborhood_district IS DISTINCT FROM t.neighborhood_district
      OR b.point IS DISTINCT FROM t.point
      OR b.data_as_of IS DISTINCT FROM t.data_as_of
      OR b.data_loaded_at IS DISTINCT FROM t.data_loaded_at
    ) AS differs
  FROM latest AS b
  LEFT JOIN incidents_current AS t ON t.id = b.id
)
SELECT
  CAST(count(*) AS BIGINT) AS batch_ids,
  CAST(count(*) FILTER (WHERE NOT present) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE present AND differs) AS BIGINT) AS changed,
  CAST(count(*) FILTER (WHERE present AND NOT differs) AS BIGINT) AS unchanged
FROM compared
