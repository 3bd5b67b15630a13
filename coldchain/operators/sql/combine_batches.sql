-- Readings and the landed batch concatenated by column name.
SELECT *, CAST(NULL AS VARCHAR) AS firmware_version, CAST(NULL AS DOUBLE) AS compressor_speed_pct
FROM sensor_measurements
UNION ALL
SELECT * FROM sensor_measurements_staging
