-- Readings more than 5 degrees from the mean of the site's trailing 31 readings.
WITH w AS (
    SELECT *, avg(temp_cabinet) OVER (PARTITION BY installation_id ORDER BY "timestamp", measurement_id,
        ingestion_timestamp NULLS FIRST, temp_cabinet NULLS FIRST
                                      ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS temp_30min_avg
    FROM sensor_measurements
)
SELECT *, temp_cabinet - temp_30min_avg AS temp_deviation FROM w
WHERE abs(temp_cabinet - temp_30min_avg) > 5
