-- Stored rows of each table.
SELECT 'installation_metadata' AS table_name, count(*) AS row_count FROM installation_metadata
UNION ALL SELECT 'sensor_measurements', count(*) FROM sensor_measurements
UNION ALL SELECT 'sensor_measurements_staging', count(*) FROM sensor_measurements_staging
UNION ALL SELECT 'kpi_energy_monthly', count(*) FROM kpi_energy_monthly
UNION ALL SELECT 'etl_watermark', count(*) FROM etl_watermark
