-- Readings that pass the sanity checks as of 2025-02-24 00:00 UTC.
SELECT * FROM sensor_measurements
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-02-24 00:00:00+00'
  AND temp_cabinet BETWEEN -40 AND 10 AND NOT isnan(temp_cabinet)
  AND power_consumption_kw >= 0 AND NOT isnan(power_consumption_kw)
  AND data_quality IN ('good', 'suspect')
