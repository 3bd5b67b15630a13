-- Rows each dashboard view returns right after publishing.
SELECT 'vw_hourly_metrics' AS view_name, (SELECT count(*) FROM (
SELECT installation_id, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       avg(temp_cabinet) AS avg_temp_cabinet, avg(temp_evaporator) AS avg_temp_evaporator,
       avg(temp_suction) AS avg_temp_suction, avg(temp_discharge) AS avg_temp_discharge,
       avg(temp_ambient) AS avg_temp_ambient, avg(pressure_suction) AS avg_pressure_suction,
       avg(pressure_discharge) AS avg_pressure_discharge, avg(power_consumption_kw) AS avg_power_kw,
       sum(energy_consumption_kwh) AS total_energy_kwh,
       CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS compressor_utilization,
       count(*) FILTER (WHERE defrost_cycle_active) AS defrost_minutes,
       count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS alarm_count
FROM sensor_measurements
WHERE hour(timezone('UTC', "timestamp")) IN (0, 6, 12, 18)
GROUP BY 1, 2
)) AS row_count
UNION ALL
SELECT 'vw_kpis_with_metadata' AS view_name, (SELECT count(*) FROM (
SELECT k.installation_id, k.report_month AS month, k.total_energy_kwh, k.energy_per_sqm, k.avg_power_kw,
       k.peak_power_kw, k.compressor_runtime_hours, k.compressor_cycles, k.defrost_cycles_count, k.alarm_count,
       k.temp_deviation_hours, k.cop_estimated, k.energy_efficiency_ratio, m.city, 'Argentina' AS country,
       m.city || ', Argentina' AS location_full, m.cabinet_type, m.square_meters AS floor_area_sqm,
       m.target_operation_temp, m.controller_model AS refrigerant_type, m.controller_model AS compressor_model,
       m.installation_date, round(k.energy_per_sqm, 2) AS energy_intensity,
       CASE WHEN k.energy_per_sqm < 30 THEN 'excellent' WHEN k.energy_per_sqm < 40 THEN 'good'
            WHEN k.energy_per_sqm < 50 THEN 'fair' ELSE 'improvable' END AS efficiency_category,
       round(k.total_energy_kwh * 0.15, 2) AS estimated_cost_usd
FROM kpi_energy_monthly k LEFT JOIN installation_metadata m ON k.installation_id = m.installation_id
)) AS row_count
UNION ALL
SELECT 'vw_benchmarking' AS view_name, (SELECT count(*) FROM (
WITH s AS (
    SELECT *, rank() OVER (PARTITION BY report_month ORDER BY energy_per_sqm ASC NULLS FIRST) AS rk,
           avg(energy_per_sqm) OVER (PARTITION BY report_month) AS mu,
           min(energy_per_sqm) OVER (PARTITION BY report_month) AS best,
           stddev_samp(energy_per_sqm) OVER (PARTITION BY report_month) AS sd
    FROM kpi_energy_monthly
)
SELECT s.installation_id, s.report_month AS month, s.energy_per_sqm, s.total_energy_kwh,
       s.compressor_runtime_hours, s.cop_estimated, s.alarm_count, m.city, m.cabinet_type,
       m.square_meters AS floor_area_sqm, CAST(s.rk AS BIGINT) AS efficiency_rank,
       round(s.mu, 2) AS market_avg_energy_per_sqm, round(s.best, 2) AS best_performer_energy_per_sqm,
       round((s.energy_per_sqm - s.mu) / nullif(s.mu, 0) * 100, 1) AS variance_from_avg_pct,
       round((s.energy_per_sqm - s.best) * m.square_meters, 2) AS potential_savings_kwh,
       round((s.energy_per_sqm - s.best) * m.square_meters * 0.15, 2) AS potential_savings_usd,
       CASE WHEN s.rk = 1 THEN 'leader' WHEN s.energy_per_sqm <= s.mu THEN 'above_average'
            WHEN s.energy_per_sqm <= s.mu + s.sd THEN 'below_average' ELSE 'needs_attention' END
           AS performance_status,
       round((s.energy_per_sqm - s.mu) / nullif(s.sd, 0), 2) AS z_score
FROM s LEFT JOIN installation_metadata m ON s.installation_id = m.installation_id
)) AS row_count
UNION ALL
SELECT 'vw_alarm_analysis' AS view_name, (SELECT count(*) FROM (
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
)) AS row_count
