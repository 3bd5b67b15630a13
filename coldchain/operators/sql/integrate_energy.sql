-- Meter rebuilt as the running sum of power / 60 per site; power floored at 0.
SELECT measurement_id, installation_id, "timestamp",
       CASE WHEN power_consumption_kw < 0 THEN 0.0 ELSE power_consumption_kw END AS power_consumption_kw,
       sum(power_consumption_kw) OVER (PARTITION BY installation_id ORDER BY "timestamp", measurement_id,
        ingestion_timestamp NULLS FIRST, power_consumption_kw NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 60.0
           AS energy_consumption_kwh
FROM sensor_measurements
