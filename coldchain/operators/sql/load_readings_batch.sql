-- Profile of the readings loaded into an empty readings table.
SELECT count(*) AS rows_loaded, count(*) AS total_rows, avg(power_consumption_kw) AS avg_power_kw,
       avg(temp_cabinet) AS avg_temp_cabinet, avg(CAST(compressor_status AS INTEGER)) * 100 AS compressor_uptime_pct,
       count(*) FILTER (WHERE alarm_high_temp) AS total_alarms_temp
FROM sensor_measurements
