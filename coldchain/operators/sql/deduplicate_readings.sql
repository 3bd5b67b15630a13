-- One reading per measurement_id: the latest ingested (ties settled by the other
-- columns in table order, NULLs lowest, so the choice is repeatable).
SELECT measurement_id, installation_id, "timestamp", temp_evaporator, temp_suction, temp_discharge, temp_ambient, temp_cabinet, pressure_suction, pressure_discharge, power_consumption_kw, energy_consumption_kwh, current_phase_a, current_phase_b, current_phase_c, voltage, power_factor, compressor_status, defrost_cycle_active, door_open, alarm_high_temp, alarm_low_pressure, alarm_high_pressure, data_quality, gateway_connection_status, ingestion_timestamp, source_system FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY ingestion_timestamp DESC NULLS LAST, installation_id DESC NULLS LAST, "timestamp" DESC NULLS LAST, temp_evaporator DESC NULLS LAST, temp_suction DESC NULLS LAST, temp_discharge DESC NULLS LAST, temp_ambient DESC NULLS LAST, temp_cabinet DESC NULLS LAST, pressure_suction DESC NULLS LAST, pressure_discharge DESC NULLS LAST, power_consumption_kw DESC NULLS LAST, energy_consumption_kwh DESC NULLS LAST, current_phase_a DESC NULLS LAST, current_phase_b DESC NULLS LAST, current_phase_c DESC NULLS LAST, voltage DESC NULLS LAST, power_factor DESC NULLS LAST, compressor_status DESC NULLS LAST, defrost_cycle_active DESC NULLS LAST, door_open DESC NULLS LAST, alarm_high_temp DESC NULLS LAST, alarm_low_pressure DESC NULLS LAST, alarm_high_pressure DESC NULLS LAST, data_quality DESC NULLS LAST, gateway_connection_status DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM sensor_measurements
) WHERE rn = 1
