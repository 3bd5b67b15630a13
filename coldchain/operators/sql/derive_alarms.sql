-- Alarm flags recomputed from temperature, target and suction pressure.
SELECT r.measurement_id, r.installation_id, r."timestamp", r.temp_cabinet, r.pressure_suction,
       m.target_operation_temp,
       abs(r.temp_cabinet - m.target_operation_temp) > 5 AS alarm_high_temp,
       r.pressure_suction < 1.5 AS alarm_low_pressure, r.pressure_suction > 4.5 AS alarm_high_pressure
FROM sensor_measurements r LEFT JOIN installation_metadata m ON r.installation_id = m.installation_id
