-- First 100 readings (by site, time and id) more than 3 deviations from their site's mean.
WITH s AS (
    SELECT installation_id, avg(power_consumption_kw) AS pm, stddev_samp(power_consumption_kw) AS ps,
           avg(temp_cabinet) AS tm, stddev_samp(temp_cabinet) AS tsd
    FROM sensor_measurements GROUP BY installation_id
), z AS (
    SELECT r.installation_id, r."timestamp", r.measurement_id, r.power_consumption_kw, r.temp_cabinet,
           (r.power_consumption_kw - s.pm) / nullif(s.ps, 0) AS pz,
           (r.temp_cabinet - s.tm) / nullif(s.tsd, 0) AS tz
    FROM sensor_measurements r JOIN s ON r.installation_id = s.installation_id
)
SELECT installation_id, "timestamp", round(power_consumption_kw, 2) AS power_kw, round(temp_cabinet, 2) AS temp,
       round(pz, 2) AS power_zscore, round(tz, 2) AS temp_zscore,
       CASE WHEN abs(pz) > 3 THEN 'power' ELSE 'temperature' END AS anomaly_type
FROM z WHERE abs(pz) > 3 OR abs(tz) > 3
ORDER BY installation_id, "timestamp", measurement_id
LIMIT 100
