WITH counted AS (
  SELECT 'incident_number' AS column_name, incident_number AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE incident_number IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'exposure_number' AS column_name, CAST(exposure_number AS VARCHAR) AS value, CAST(exposure_number AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE exposure_number IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'id' AS column_name, id AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'address' AS column_name, address AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE address IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'incident_date' AS column_name, CASE WHEN epoch_us(incident_date) % 1000000 = 0 THEN strftime(incident_date, '%Y-%m-%d %H:%M:%S') ELSE strftime(incident_date, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE incident_date IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'call_number' AS column_name, call_number AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE call_number IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'alarm_dttm' AS column_name, CASE WHEN epoch_us(alarm_dttm) % 1000000 = 0 THEN strftime(alarm_dttm, '%Y-%m-%d %H:%M:%S') ELSE strftime(alarm_dttm, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE alarm_dttm IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'arrival_dttm' AS column_name, CASE WHEN epoch_us(arrival_dttm) % 1000000 = 0 THEN strftime(arrival_dttm, '%Y-%m-%d %H:%M:%S') ELSE strftime(arrival_dttm, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE arrival_dttm IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'close_dttm' AS column_name, CASE WHEN epoch_us(close_dttm) % 1000000 = 0 THEN strftime(close_dttm, '%Y-%m-%d %H:%M:%S') ELSE strftime(close_dttm, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE close_dttm IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'city' AS column_name, city AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE city IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'zipcode' AS column_name, zipcode AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE zipcode IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'battalion' AS column_name, battalion AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE battalion IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'station_area' AS column_name, station_area AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE station_area IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'box' AS column_name, box AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE box IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'suppression_units' AS column_name, CAST(suppression_units AS VARCHAR) AS value, CAST(suppression_units AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE suppression_units IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'suppression_personnel' AS column_name, CAST(suppression_personnel AS VARCHAR) AS value, CAST(suppression_personnel AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE suppression_personnel IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ems_units' AS column_name, CAST(ems_units AS VARCHAR) AS value, CAST(ems_units AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE ems_units IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ems_personnel' AS column_name, CAST(ems_personnel AS VARCHAR) AS value, CAST(ems_personnel AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE ems_personnel IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'other_units' AS column_name, CAST(other_units AS VARCHAR) AS value, CAST(other_units AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE other_units IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'other_personnel' AS column_name, CAST(other_personnel AS VARCHAR) AS value, CAST(other_personnel AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE other_personnel IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'first_unit_on_scene' AS column_name, first_unit_on_scene AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE first_unit_on_scene IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'estimated_property_loss' AS column_name, CAST(estimated_property_loss AS VARCHAR) AS value, CAST(estimated_property_loss AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE estimated_property_loss IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'estimated_contents_loss' AS column_name, CAST(estimated_contents_loss AS VARCHAR) AS value, CAST(estimated_contents_loss AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE estimated_contents_loss IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'fire_fatalities' AS column_name, CAST(fire_fatalities AS VARCHAR) AS value, CAST(fire_fatalities AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE fire_fatalities IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'fire_injuries' AS column_name, CAST(fire_injuries AS VARCHAR) AS value, CAST(fire_injuries AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE fire_injuries IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'civilian_fatalities' AS column_name, CAST(civilian_fatalities AS VARCHAR) AS value, CAST(civilian_fatalities AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE civilian_fatalities IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'civilian_injuries' AS column_name, CAST(civilian_injuries AS VARCHAR) AS value, CAST(civilian_injuries AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE civilian_injuries IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_alarms' AS column_name, CAST(number_of_alarms AS VARCHAR) AS value, CAST(number_of_alarms AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_alarms IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'primary_situation' AS column_name, primary_situation AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE primary_situation IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'mutual_aid' AS column_name, mutual_aid AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE mutual_aid IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'action_taken_primary' AS column_name, action_taken_primary AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE action_taken_primary IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'action_taken_secondary' AS column_name, action_taken_secondary AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE action_taken_secondary IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'action_taken_other' AS column_name, action_taken_other AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE action_taken_other IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detector_alerted_occupants' AS column_name, detector_alerted_occupants AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detector_alerted_occupants IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'property_use' AS column_name, property_use AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE property_use IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'area_of_fire_origin' AS column_name, area_of_fire_origin AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE area_of_fire_origin IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ignition_cause' AS column_name, ignition_cause AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE ignition_cause IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ignition_factor_primary' AS column_name, ignition_factor_primary AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE ignition_factor_primary IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'ignition_factor_secondary' AS column_name, ignition_factor_secondary AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE ignition_factor_secondary IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'heat_source' AS column_name, heat_source AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE heat_source IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'item_first_ignited' AS column_name, item_first_ignited AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE item_first_ignited IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'human_factors_associated_with_ignition' AS column_name, human_factors_associated_with_ignition AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE human_factors_associated_with_ignition IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'structure_type' AS column_name, structure_type AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE structure_type IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'structure_status' AS column_name, structure_status AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE structure_status IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'floor_of_fire_origin' AS column_name, floor_of_fire_origin AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE floor_of_fire_origin IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'fire_spread' AS column_name, fire_spread AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE fire_spread IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'no_flame_spread' AS column_name, no_flame_spread AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE no_flame_spread IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_floors_with_minimum_damage' AS column_name, CAST(number_of_floors_with_minimum_damage AS VARCHAR) AS value, CAST(number_of_floors_with_minimum_damage AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_floors_with_minimum_damage IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_floors_with_significant_damage' AS column_name, CAST(number_of_floors_with_significant_damage AS VARCHAR) AS value, CAST(number_of_floors_with_significant_damage AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_floors_with_significant_damage IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_floors_with_heavy_damage' AS column_name, CAST(number_of_floors_with_heavy_damage AS VARCHAR) AS value, CAST(number_of_floors_with_heavy_damage AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_floors_with_heavy_damage IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_floors_with_extreme_damage' AS column_name, CAST(number_of_floors_with_extreme_damage AS VARCHAR) AS value, CAST(number_of_floors_with_extreme_damage AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_floors_with_extreme_damage IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detectors_present' AS column_name, detectors_present AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detectors_present IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detector_type' AS column_name, detector_type AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detector_type IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detector_operation' AS column_name, detector_operation AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detector_operation IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detector_effectiveness' AS column_name, detector_effectiveness AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detector_effectiveness IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'detector_failure_reason' AS column_name, detector_failure_reason AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE detector_failure_reason IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'automatic_extinguishing_system_present' AS column_name, automatic_extinguishing_system_present AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE automatic_extinguishing_system_present IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'automatic_extinguishing_sytem_type' AS column_name, automatic_extinguishing_sytem_type AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE automatic_extinguishing_sytem_type IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'automatic_extinguishing_sytem_perfomance' AS column_name, automatic_extinguishing_sytem_perfomance AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE automatic_extinguishing_sytem_perfomance IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'automatic_extinguishing_sytem_failure_reason' AS column_name, automatic_extinguishing_sytem_failure_reason AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE automatic_extinguishing_sytem_failure_reason IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'number_of_sprinkler_heads_operating' AS column_name, CAST(number_of_sprinkler_heads_operating AS VARCHAR) AS value, CAST(number_of_sprinkler_heads_operating AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE number_of_sprinkler_heads_operating IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'supervisor_district' AS column_name, CAST(supervisor_district AS VARCHAR) AS value, CAST(supervisor_district AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE supervisor_district IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'neighborhood_district' AS column_name, neighborhood_district AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE neighborhood_district IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'point' AS column_name, point AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE point IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'data_as_of' AS column_name, CASE WHEN epoch_us(data_as_of) % 1000000 = 0 THEN strftime(data_as_of, '%Y-%m-%d %H:%M:%S') ELSE strftime(data_as_of, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE data_as_of IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'data_loaded_at' AS column_name, CASE WHEN epoch_us(data_loaded_at) % 1000000 = 0 THEN strftime(data_loaded_at, '%Y-%m-%d %H:%M:%S') ELSE strftime(data_loaded_at, '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE data_loaded_at IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'created_at' AS column_name, CASE WHEN epoch_us(timezone('UTC', created_at)) % 1000000 = 0 THEN strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE created_at IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'updated_at' AS column_name, CASE WHEN epoch_us(timezone('UTC', updated_at)) % 1000000 = 0 THEN strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') END AS value, CAST(NULL AS DECIMAL(38, 6)) AS num, count(*) AS n
  FROM incidents_current WHERE updated_at IS NOT NULL GROUP BY ALL
),
per_column AS (
  SELECT column_name, sum(n) AS non_null_count, count(*) AS distinct_count FROM counted GROUP BY column_name
),
top AS (
  SELECT column_name, value AS top_value, n AS top_count FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, num ASC NULLS LAST, value ASC) AS r
    FROM counted
  ) WHERE r = 1
),
columns_of AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'incidents_current'
)
SELECT
  c.column_name,
  CAST(coalesce(p.non_null_count, 0) AS BIGINT) AS non_null_count,
  CAST(coalesce(p.distinct_count, 0) AS BIGINT) AS distinct_count,
  t.top_value,
  CAST(t.top_count AS BIGINT) AS top_count
FROM columns_of AS c
LEFT JOIN per_column AS p USING (column_name)
LEFT JOIN top AS t USING (column_name)
