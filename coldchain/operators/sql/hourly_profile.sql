-- Hour-of-day profile per registered site.
WITH g AS (
    SELECT installation_id, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
           avg(TRY_CAST(power_consumption_kw AS DECIMAL(20, 8))) AS p, avg(TRY_CAST(temp_cabinet AS DECIMAL(20, 8))) AS t,
           avg(TRY_CAST(temp_ambient AS DECIMAL(20, 8))) AS a,
           CAST(count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS DOUBLE)
               * 100.0 / CAST(count(*) AS DOUBLE) AS rate
    FROM sensor_measurements GROUP BY 1, 2
), s AS (SELECT *, avg(p) OVER (PARTITION BY installation_id) AS site_mean FROM g)
SELECT s.installation_id, m.cabinet_type, s.hour_of_day, round(s.p, 2) AS avg_power_kw,
       round(s.t, 2) AS avg_temp_cabinet, round(s.a, 2) AS avg_temp_ambient, round(s.rate, 2) AS alarm_rate_pct,
       CASE WHEN s.p > 1.2 * s.site_mean THEN 'peak' ELSE 'normal' END AS consumption_pattern,
       CASE WHEN abs(s.t - m.target_operation_temp) > 3 THEN 'deviation' ELSE 'ok' END AS temp_status
FROM s JOIN installation_metadata m ON s.installation_id = m.installation_id
ORDER BY s.installation_id, s.hour_of_day
