-- Alarm episodes per site and alarm type: a new episode starts when an alarm row follows
-- the previous one of its type by more than 5 minutes.
WITH typed AS (
    SELECT installation_id, "timestamp", 'temperature' AS alarm_type FROM sensor_measurements WHERE alarm_high_temp
    UNION ALL
    SELECT installation_id, "timestamp", 'low_pressure' FROM sensor_measurements WHERE alarm_low_pressure
    UNION ALL
    SELECT installation_id, "timestamp", 'high_pressure' FROM sensor_measurements WHERE alarm_high_pressure
), o AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY installation_id, alarm_type ORDER BY "timestamp") AS prev
    FROM typed
), e AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" > prev + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY installation_id, alarm_type ORDER BY "timestamp"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM o
), g AS (
    SELECT installation_id, alarm_type, episode, min("timestamp") AS episode_start,
           max("timestamp") AS episode_last, count(*) AS alarm_minutes
    FROM e GROUP BY installation_id, alarm_type, episode
)
SELECT g.installation_id, g.alarm_type, g.episode_start, g.episode_last, g.alarm_minutes,
       CASE WHEN g.alarm_minutes <= 5 THEN 'minor' WHEN g.alarm_minutes <= 15 THEN 'moderate' ELSE 'critical' END
           AS severity,
       m.city, m.cabinet_type
FROM g LEFT JOIN installation_metadata m ON g.installation_id = m.installation_id
