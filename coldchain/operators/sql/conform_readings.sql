-- The landed batch conformed: NaN becomes NULL in double columns; rows missing a
-- required value (measurement_id, installation_id, timestamp) are set aside.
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
