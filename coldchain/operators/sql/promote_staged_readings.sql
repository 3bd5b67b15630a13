-- Promotion of the landed batch as of 2025-02-24 00:00 UTC: conformed rows with every
-- required value that pass the plausibility checks, one per measurement_id (the latest
-- ingested), whose id is not stored yet, with their UTC day.
WITH c AS (
    SELECT measurement_id,
           installation_id,
           "timestamp",
           CASE WHEN isnan(temp_evaporator) THEN NULL ELSE temp_evaporator END AS temp_evaporator,
           CASE WHEN isnan(temp_suction) THEN NULL ELSE temp_suction END AS temp_suction,
           CASE WHEN isnan(temp_discharge) THEN NULL ELSE temp_discharge END AS temp_discharge,
           CASE WHEN isnan(temp_ambient) THEN NULL ELSE temp_ambient END AS temp_ambient,
           CASE WHEN isnan(temp_cabinet) THEN NULL ELSE temp_cabinet END AS temp_cabinet,
           CASE WHEN isnan(pressure_suction) THEN NULL ELSE pressure_suction END AS pressure_suction,
           CASE WHEN isnan(pressure_discharge) THEN NULL ELSE pressure_discharge END AS pressure_discharge,
           CASE WHEN isnan(power_consumption_kw) THEN NULL ELSE power_consumption_kw END AS power_consumption_kw,
           CASE WHEN isnan(energy_consumption_kwh) THEN NULL ELSE energy_consumption_kwh END AS energy_consumption_kwh,
           CASE WHEN isnan(current_phase_a) THEN NULL ELSE current_phase_a END AS current_phase_a,
           CASE WHEN isnan(current_phase_b) THEN NULL ELSE current_phase_b END AS current_phase_b,
           CASE WHEN isnan(current_phase_c) THEN NULL ELSE current_phase_c END AS current_phase_c,
           CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
           CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS power_factor,
           compressor_status,
           defrost_cycle_active,
           door_open,
           alarm_high_temp,
           alarm_low_pressure,
           alarm_high_pressure,
           data_quality,
           gateway_connection_status,
           ingestion_timestamp,
           source_system,
           firmware_version,
           CASE WHEN isnan(compressor_speed_pct) THEN NULL ELSE compressor_speed_pct END AS compressor_speed_pct
    FROM sensor_measurements_staging
    WHERE measurement_id IS NOT NULL AND installation_id IS NOT NULL AND "timestamp" IS NOT NULL
), ok AS (
    SELECT * FROM c
    WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-02-24 00:00:00+00'
      AND temp_cabinet BETWEEN -40 AND 10 AND power_consumption_kw >= 0
      AND data_quality IN ('good', 'suspect')
), one AS (
    SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY ingestion_timestamp DESC NULLS LAST, installation_id DESC NULLS LAST, "timestamp" DESC NULLS LAST, temp_evaporator DESC NULLS LAST, temp_suction DESC NULLS LAST, temp_discharge DESC NULLS LAST, temp_ambient DESC NULLS LAST, temp_cabinet DESC NULLS LAST, pressure_suction DESC NULLS LAST, pressure_discharge DESC NULLS LAST, power_consumption_kw DESC NULLS LAST, energy_consumption_kwh DESC NULLS LAST, current_phase_a DESC NULLS LAST, current_phase_b DESC NULLS LAST, current_phase_c DESC NULLS LAST, voltage DESC NULLS LAST, power_factor DESC NULLS LAST, compressor_status DESC NULLS LAST, defrost_cycle_active DESC NULLS LAST, door_open DESC NULLS LAST, alarm_high_temp DESC NULLS LAST, alarm_low_pressure DESC NULLS LAST, alarm_high_pressure DESC NULLS LAST, data_quality DESC NULLS LAST, gateway_connection_status DESC NULLS LAST, source_system DESC NULLS LAST, firmware_version DESC NULLS LAST, compressor_speed_pct DESC NULLS LAST) AS rn FROM ok
)
SELECT measurement_id, installation_id, "timestamp", temp_evaporator, temp_suction, temp_discharge, temp_ambient, temp_cabinet, pressure_suction, pressure_discharge, power_consumption_kw, energy_consumption_kwh, current_phase_a, current_phase_b, current_phase_c, voltage, power_factor, compressor_status, defrost_cycle_active, door_open, alarm_high_temp, alarm_low_pressure, alarm_high_pressure, data_quality, gateway_connection_status, ingestion_timestamp, source_system, firmware_version, compressor_speed_pct, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM one
WHERE rn = 1 AND measurement_id NOT IN (SELECT measurement_id FROM sensor_measurements)
