-- Phase currents from power at 220 V and power factor 0.88.
WITH c AS (
    SELECT measurement_id, installation_id, "timestamp",
           power_consumption_kw * 1000.0 / (sqrt(3) * 220.0 * 0.88) / 3.0 AS each FROM sensor_measurements
)
SELECT measurement_id, installation_id, "timestamp",
       CASE WHEN each < 0 THEN 0.0 ELSE each END AS current_phase_a,
       CASE WHEN each < 0 THEN 0.0 ELSE each END AS current_phase_b,
       CASE WHEN each < 0 THEN 0.0 ELSE each END AS current_phase_c
FROM c
