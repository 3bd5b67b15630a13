-- Landed readings that fail a check, with the failed checks.
WITH c AS (
    SELECT *, concat_ws(',',
        CASE WHEN measurement_id IS NULL OR installation_id IS NULL OR "timestamp" IS NULL THEN 'missing_key' END,
        CASE WHEN ("timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-02-24 00:00:00+00') IS NOT TRUE THEN 'timestamp' END,
        CASE WHEN (temp_cabinet BETWEEN -40 AND 10) IS NOT TRUE THEN 'temp_cabinet' END,
        CASE WHEN (power_consumption_kw >= 0 AND NOT isnan(power_consumption_kw)) IS NOT TRUE THEN 'power' END,
        CASE WHEN (data_quality IN ('good', 'suspect')) IS NOT TRUE THEN 'data_quality' END) AS reasons
    FROM sensor_measurements_staging
)
SELECT measurement_id, installation_id, "timestamp", temp_cabinet, power_consumption_kw, data_quality, ingestion_timestamp, reasons
FROM c WHERE reasons <> ''
