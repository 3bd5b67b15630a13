-- Daily failure risk per registered site: five indicators, each scored against the site's
-- previous 14 days (at least 7 of them), and the count of indicators more than 2 deviations worse.
WITH g AS (
    SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           count(*) FILTER (WHERE compressor_status) AS n_on, count(compressor_status) AS n_known,
           avg(CASE WHEN compressor_status THEN power_consumption_kw END) AS running_power_kw,
           avg(temp_cabinet) AS t,
           count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS n_alarm,
           avg(pressure_discharge) AS pd, avg(pressure_suction) AS ps
    FROM sensor_measurements GROUP BY 1, 2
), d AS (
    SELECT g.installation_id, g.day, m.cabinet_type, m.target_operation_temp,
           CAST(g.n_on AS DOUBLE) * 100.0 / nullif(CAST(g.n_known AS DOUBLE), 0) AS duty_pct,
           g.running_power_kw, abs(g.t - m.target_operation_temp) AS temp_drift_c,
           CAST(g.n_alarm AS DOUBLE) AS alarm_minutes, g.pd / nullif(g.ps, 0) AS pressure_ratio
    FROM g JOIN (SELECT DISTINCT installation_id, cabinet_type, target_operation_temp FROM installation_metadata) m ON g.installation_id = m.installation_id
), z AS (
    SELECT *,
           CASE WHEN count(duty_pct) OVER baseline >= 7 AND stddev_samp(duty_pct) OVER baseline > 0
                THEN (duty_pct - avg(duty_pct) OVER baseline) / stddev_samp(duty_pct) OVER baseline END AS duty_pct_z,
           CASE WHEN count(running_power_kw) OVER baseline >= 7 AND stddev_samp(running_power_kw) OVER baseline > 0
                THEN (running_power_kw - avg(running_power_kw) OVER baseline) / stddev_samp(running_power_kw) OVER baseline END AS running_power_kw_z,
           CASE WHEN count(temp_drift_c) OVER baseline >= 7 AND stddev_samp(temp_drift_c) OVER baseline > 0
                THEN (temp_drift_c - avg(temp_drift_c) OVER baseline) / stddev_samp(temp_drift_c) OVER baseline END AS temp_drift_c_z,
           CASE WHEN count(alarm_minutes) OVER baseline >= 7 AND stddev_samp(alarm_minutes) OVER baseline > 0
                THEN (alarm_minutes - avg(alarm_minutes) OVER baseline) / stddev_samp(alarm_minutes) OVER baseline END AS alarm_minutes_z,
           CASE WHEN count(pressure_ratio) OVER baseline >= 7 AND stddev_samp(pressure_ratio) OVER baseline > 0
                THEN (pressure_ratio - avg(pressure_ratio) OVER baseline) / stddev_samp(pressure_ratio) OVER baseline END AS pressure_ratio_z
    FROM d
    WINDOW baseline AS (PARTITION BY installation_id, cabinet_type, target_operation_temp ORDER BY day
                        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), s AS (
    SELECT *, CASE WHEN duty_pct_z > 2 THEN 1 ELSE 0 END + CASE WHEN running_power_kw_z > 2 THEN 1 ELSE 0 END + CASE WHEN temp_drift_c_z > 2 THEN 1 ELSE 0 END + CASE WHEN alarm_minutes_z > 2 THEN 1 ELSE 0 END + CASE WHEN pressure_ratio_z > 2 THEN 1 ELSE 0 END AS risk_score FROM z
)
SELECT installation_id, day, cabinet_type, duty_pct, running_power_kw, temp_drift_c, alarm_minutes, pressure_ratio, duty_pct_z, running_power_kw_z, temp_drift_c_z, alarm_minutes_z, pressure_ratio_z,
       risk_score, CASE WHEN risk_score >= 2 THEN 'at_risk' WHEN risk_score = 1 THEN 'watch' ELSE 'normal' END AS risk_level
FROM s
