WITH typed AS (
  SELECT
    fetch_id, page_no, row_in_page,
    id AS raw_id,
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
    CASE WHEN regexp_full_match(CASE WHEN data_loaded_at IN ('', 'NaN') THEN NULL ELSE data_loaded_at END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(replace(CASE WHEN data_loaded_at IN ('', 'NaN') THEN NULL ELSE data_loaded_at END, 'T', ' ') AS TIMESTAMP) END AS data_loaded_at,
    CASE WHEN exposure_number IN ('', 'NaN') THEN NULL ELSE exposure_number END IS NOT NULL AS given_exposure_number,
    CASE WHEN incident_date IN ('', 'NaN') THEN NULL ELSE incident_date END IS NOT NULL AS given_incident_date,
    CASE WHEN alarm_dttm IN ('', 'NaN') THEN NULL ELSE alarm_dttm END IS NOT NULL AS given_alarm_dttm,
    CASE WHEN arrival_dttm IN ('', 'NaN') THEN NULL ELSE arrival_dttm END IS NOT NULL AS given_arrival_dttm,
    CASE WHEN close_dttm IN ('', 'NaN') THEN NULL ELSE close_dttm END IS NOT NULL AS given_close_dttm,
    CASE WHEN suppression_units IN ('', 'NaN') THEN NULL ELSE suppression_units END IS NOT NULL AS given_suppression_units,
    CASE WHEN suppression_personnel IN ('', 'NaN') THEN NULL ELSE suppression_personnel END IS NOT NULL AS given_suppression_personnel,
    CASE WHEN ems_units IN ('', 'NaN') THEN NULL ELSE ems_units END IS NOT NULL AS given_ems_units,
    CASE WHEN ems_personnel IN ('', 'NaN') THEN NULL ELSE ems_personnel END IS NOT NULL AS given_ems_personnel,
    CASE WHEN other_units IN ('', 'NaN') THEN NULL ELSE other_units END IS NOT NULL AS given_other_units,
    CASE WHEN other_personnel IN ('', 'NaN') THEN NULL ELSE other_personnel END IS NOT NULL AS given_other_personnel,
    CASE WHEN estimated_property_loss IN ('', 'NaN') THEN NULL ELSE estimated_property_loss END IS NOT NULL AS given_estimated_property_loss,
    CASE WHEN estimated_contents_loss IN ('', 'NaN') THEN NULL ELSE estimated_contents_loss END IS NOT NULL AS given_estimated_contents_loss,
    CASE WHEN fire_fatalities IN ('', 'NaN') THEN NULL ELSE fire_fatalities END IS NOT NULL AS given_fire_fatalities,
    CASE WHEN fire_injuries IN ('', 'NaN') THEN NULL ELSE fire_injuries END IS NOT NULL AS given_fire_injuries,
    CASE WHEN civilian_fatalities IN ('', 'NaN') THEN NULL ELSE civilian_fatalities END IS NOT NULL AS given_civilian_fatalities,
    CASE WHEN civilian_injuries IN ('', 'NaN') THEN NULL ELSE civilian_injuries END IS NOT NULL AS given_civilian_injuries,
    CASE WHEN number_of_alarms IN ('', 'NaN') THEN NULL ELSE number_of_alarms END IS NOT NULL AS given_number_of_alarms,
    CASE WHEN number_of_floors_with_minimum_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_minimum_damage END IS NOT NULL AS given_number_of_floors_with_minimum_damage,
    CASE WHEN number_of_floors_with_significant_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_significant_damage END IS NOT NULL AS given_number_of_floors_with_significant_damage,
    CASE WHEN number_of_floors_with_heavy_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_heavy_damage END IS NOT NULL AS given_number_of_floors_with_heavy_damage,
    CASE WHEN number_of_floors_with_extreme_damage IN ('', 'NaN') THEN NULL ELSE number_of_floors_with_extreme_damage END IS NOT NULL AS given_number_of_floors_with_extreme_damage,
    CASE WHEN number_of_sprinkler_heads_operating IN ('', 'NaN') THEN NULL ELSE number_of_sprinkler_heads_operating END IS NOT NULL AS given_number_of_sprinkler_heads_operating,
    CASE WHEN supervisor_district IN ('', 'NaN') THEN NULL ELSE supervisor_district END IS NOT NULL AS given_supervisor_district,
    CASE WHEN data_as_of IN ('', 'NaN') THEN NULL ELSE data_as_of END IS NOT NULL AS given_data_as_of,
    CASE WHEN data_loaded_at IN ('', 'NaN') THEN NULL ELSE data_loaded_at END IS NOT NULL AS given_data_loaded_at
  FROM incident_feed
),
flagged AS (
  SELECT *, coalesce(
      CASE WHEN given_exposure_number AND exposure_number IS NULL THEN 'exposure_number' END,
      CASE WHEN given_incident_date AND incident_date IS NULL THEN 'incident_date' END,
      CASE WHEN given_alarm_dttm AND alarm_dttm IS NULL THEN 'alarm_dttm' END,
      CASE WHEN given_arrival_dttm AND arrival_dttm IS NULL THEN 'arrival_dttm' END,
      CASE WHEN given_close_dttm AND close_dttm IS NULL THEN 'close_dttm' END,
      CASE WHEN given_suppression_units AND suppression_units IS NULL THEN 'suppression_units' END,
      CASE WHEN given_suppression_personnel AND suppression_personnel IS NULL THEN 'suppression_personnel' END,
      CASE WHEN given_ems_units AND ems_units IS NULL THEN 'ems_units' END,
      CASE WHEN given_ems_personnel AND ems_personnel IS NULL THEN 'ems_personnel' END,
      CASE WHEN given_other_units AND other_units IS NULL THEN 'other_units' END,
      CASE WHEN given_other_personnel AND other_personnel IS NULL THEN 'other_personnel' END,
      CASE WHEN given_estimated_property_loss AND estimated_property_loss IS NULL THEN 'estimated_property_loss' END,
      CASE WHEN given_estimated_contents_loss AND estimated_contents_loss IS NULL THEN 'estimated_contents_loss' END,
      CASE WHEN given_fire_fatalities AND fire_fatalities IS NULL THEN 'fire_fatalities' END,
      CASE WHEN given_fire_injuries AND fire_injuries IS NULL THEN 'fire_injuries' END,
      CASE WHEN given_civilian_fatalities AND civilian_fatalities IS NULL THEN 'civilian_fatalities' END,
      CASE WHEN given_civilian_injuries AND civilian_injuries IS NULL THEN 'civilian_injuries' END,
      CASE WHEN given_number_of_alarms AND number_of_alarms IS NULL THEN 'number_of_alarms' END,
      CASE WHEN given_number_of_floors_with_minimum_damage AND number_of_floors_with_minimum_damage IS NULL THEN 'number_of_floors_with_minimum_damage' END,
      CASE WHEN given_number_of_floors_with_significant_damage AND number_of_floors_with_significant_damage IS NULL THEN 'number_of_floors_with_significant_damage' END,
      CASE WHEN given_number_of_floors_with_heavy_damage AND number_of_floors_with_heavy_damage IS NULL THEN 'number_of_floors_with_heavy_damage' END,
      CASE WHEN given_number_of_floors_with_extreme_damage AND number_of_floors_with_extreme_damage IS NULL THEN 'number_of_floors_with_extreme_damage' END,
      CASE WHEN given_number_of_sprinkler_heads_operating AND number_of_sprinkler_heads_operating IS NULL THEN 'number_of_sprinkler_heads_operating' END,
      CASE WHEN given_supervisor_district AND supervisor_district IS NULL THEN 'supervisor_district' END,
      CASE WHEN given_data_as_of AND data_as_of IS NULL THEN 'data_as_of' END,
      CASE WHEN given_data_loaded_at AND data_loaded_at IS NULL THEN 'data_loaded_at' END
    ) AS bad_column
  FROM typed
)
SELECT
  fetch_id, page_no, row_in_page, raw_id AS id,
  CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_value:' || bad_column END AS reason
FROM flagged
WHERE id IS NULL OR bad_column IS NOT NULL
