-- Meter, floored power, phase currents (220 V, power factor 0.88) and alarm flags derived
-- from power, cabinet temperature, suction pressure and every registry row of the site.
WITH m AS (
    SELECT measurement_id, installation_id, "timestamp", power_consumption_kw AS p, temp_cabinet, pressure_suction,
           sum(power_consumption_kw) OVER (PARTITION BY installation_id ORDER BY "timestamp", measurement_id,
               ingestion_timestamp NULLS FIRST, power_consumption_kw NULLS FIRST, temp_cabinet NULLS FIRST,
               pressure_suction NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 60.0 AS energy_consumption_kwh,
           power_consumption_kw * 1000.0 / (sqrt(3) * 220.0 * 0.88) / 3.0 AS each
    FROM sensor_measurements
)
SELECT m.measurement_id, m.installation_id, m."timestamp",
       CASE WHEN m.p < 0 THEN 0.0 ELSE m.p END AS power_consumption_kw, m.energy_consumption_kwh,
       CASE WHEN m.each < 0 THEN 0.0 ELSE m.each END AS current_phase_a,
       CASE WHEN m.each < 0 THEN 0.0 ELSE m.each END AS current_phase_b,
       CASE WHEN m.each < 0 THEN 0.0 ELSE m.each END AS current_phase_c,
       abs(m.temp_cabinet - r.target_operation_temp) > 5 AS alarm_high_temp,
       m.pressure_suction < 1.5 AS alarm_low_pressure, m.pressure_suction > 4.5 AS alarm_high_pressure
FROM m LEFT JOIN installation_metadata r ON m.installation_id = r.installation_id
