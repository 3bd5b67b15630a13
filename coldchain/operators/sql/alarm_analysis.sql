-- Every site-hour with at least one alarm.
WITH g AS (
    SELECT installation_id, date_trunc('hour', timezone('UTC', "timestamp")) AS h,
           count(*) FILTER (WHERE alarm_high_temp) AS a, count(*) FILTER (WHERE alarm_low_pressure) AS b,
           count(*) FILTER (WHERE alarm_high_pressure) AS c,
           count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS total,
           avg(TRY_CAST(CASE WHEN alarm_high_temp THEN temp_cabinet END AS DECIMAL(20, 8))) AS t,
           avg(TRY_CAST(CASE WHEN alarm_low_pressure THEN pressure_suction END AS DECIMAL(20, 8))) AS p,
           avg(TRY_CAST(power_consumption_kw AS DECIMAL(20, 8))) AS pw,
           CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS up,
           count(*) FILTER (WHERE defrost_cycle_active) AS defrost_minutes
    FROM sensor_measurements GROUP BY 1, 2
)
SELECT g.installation_id, timezone('UTC', g.h) AS hour, CAST(g.h AS DATE) AS date,
       CAST(hour(g.h) AS INTEGER) AS hour_of_day, strftime(g.h, '%A') AS day_name, m.city, m.cabinet_type,
       g.a AS alarm_high_temp_count, g.b AS alarm_low_pressure_count, g.c AS alarm_high_pressure_count,
       g.total AS total_alarms, round(CAST(g.total AS DOUBLE) / 60.0, 2) AS alarm_hours,
       CASE WHEN g.total <= 5 THEN 'minor' WHEN g.total <= 15 THEN 'moderate' ELSE 'critical' END AS alarm_severity,
       CASE WHEN g.a > g.b AND g.a > g.c THEN 'temperature' WHEN g.b > g.c THEN 'low_pressure'
            ELSE 'high_pressure' END AS primary_alarm_type,
       round(g.t, 2) AS temp_during_alarm, round(g.p, 2) AS pressure_during_alarm, round(g.pw, 2) AS avg_power_kw,
       round(g.up, 1) AS compressor_uptime_pct, g.defrost_minutes,
       CASE WHEN hour(g.h) BETWEEN 6 AND 14 THEN 'morning' WHEN hour(g.h) BETWEEN 15 AND 22 THEN 'afternoon'
            ELSE 'night' END AS shift
FROM g LEFT JOIN installation_metadata m ON g.installation_id = m.installation_id
WHERE g.total > 0
