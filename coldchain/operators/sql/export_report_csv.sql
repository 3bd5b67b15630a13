-- Daily energy and compressor time per site, 2025-01-13 to 2025-02-23.
SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       max(energy_consumption_kwh) - min(energy_consumption_kwh) AS total_energy_kwh,
       CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) / 60.0 AS compressor_on_hours,
       CAST(count(*) FILTER (WHERE NOT compressor_status) AS DOUBLE) / 60.0 AS compressor_off_hours,
       count(*) AS readings
FROM sensor_measurements
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-01-13' AND DATE '2025-02-23'
GROUP BY 1, 2
