-- Alarm minutes of the site in the day before each failure.
WITH f AS (SELECT *, row_number() OVER () AS n FROM equipment_failures WHERE failed_at IS NOT NULL)
SELECT any_value(f.failure_id) AS failure_id, any_value(f.installation_id) AS installation_id, any_value(f.failed_at) AS failed_at,
       any_value(f.component) AS component,
       CASE WHEN any_value(f.repaired_at) >= any_value(f.failed_at)
            THEN (epoch_us(any_value(f.repaired_at)) - epoch_us(any_value(f.failed_at))) / 3.6e9 END AS repair_hours,
       count(DISTINCT date_trunc('minute', r."timestamp")) AS reading_minutes,
       count(DISTINCT date_trunc('minute', r."timestamp")) FILTER (WHERE r.alarm_high_temp) AS temperature_minutes,
       count(DISTINCT date_trunc('minute', r."timestamp")) FILTER (WHERE r.alarm_low_pressure) AS low_pressure_minutes,
       count(DISTINCT date_trunc('minute', r."timestamp")) FILTER (WHERE r.alarm_high_pressure) AS high_pressure_minutes,
       (epoch_us(any_value(f.failed_at)) - min(epoch_us(r."timestamp"))
           FILTER (WHERE r.alarm_high_temp OR r.alarm_low_pressure OR r.alarm_high_pressure)) / 3.6e9 AS warning_hours
FROM f LEFT JOIN sensor_measurements r ON r.installation_id = f.installation_id
     AND r."timestamp" >= f.failed_at - INTERVAL 24 HOUR AND r."timestamp" < f.failed_at
GROUP BY f.n
