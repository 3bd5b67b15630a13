-- Site-hours with at least one alarm: counts by type, conditions during alarms, weekday and shift.
WITH hours AS (
  SELECT installation_id, date_trunc('HOUR', `timestamp`) AS hour,
         count_if(alarm_high_temp) AS high_temp, count_if(alarm_low_pressure) AS low_pressure,
         count_if(alarm_high_pressure) AS high_pressure,
         count_if(alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS total,
         round(avg(CASE WHEN alarm_high_temp THEN temp_cabinet END), 9) AS temperature,
         round(avg(CASE WHEN alarm_low_pressure THEN pressure_suction END), 9) AS pressure,
         round(avg(power_consumption_kw), 9) AS power,
         count_if(compressor_status) * 100D / count(*) AS running, count_if(defrost_cycle_active) AS defrost_minutes
  FROM {readings} GROUP BY ALL
)
SELECT installation_id, hour, to_date(hour) AS date, hour(hour) AS hour_of_day, date_format(hour, 'EEEE') AS day_name,
       site.city, site.cabinet_type, high_temp AS alarm_high_temp_count, low_pressure AS alarm_low_pressure_count,
       high_pressure AS alarm_high_pressure_count, total AS total_alarms,
       round(total / 60D * 100D) / 100D AS alarm_hours,
       CASE WHEN total <= 5 THEN 'minor' WHEN total <= 15 THEN 'moderate' ELSE 'critical' END AS alarm_severity,
       CASE WHEN high_temp > low_pressure AND high_temp > high_pressure THEN 'temperature'
            WHEN low_pressure > high_pressure THEN 'low_pressure' ELSE 'high_pressure' END AS primary_alarm_type,
       round(temperature * 100D) / 100D AS temp_during_alarm, round(pressure * 100D) / 100D AS pressure_during_alarm,
       round(power * 100D) / 100D AS avg_power_kw, round(running * 10D) / 10D AS compressor_uptime_pct, defrost_minutes,
       CASE WHEN hour(hour) BETWEEN 6 AND 14 THEN 'morning' WHEN hour(hour) BETWEEN 15 AND 22 THEN 'afternoon'
            ELSE 'night' END AS shift
FROM hours LEFT JOIN {registry} AS site USING (installation_id)
WHERE total > 0
