-- Monthly KPIs per active site: readings joined to active registry rows,
-- grouped by site, UTC month, area and target; ratio to the month's mean.
WITH j AS (
    SELECT r.*, m.square_meters, m.target_operation_temp,
           CAST(date_trunc('month', timezone('UTC', r."timestamp")) AS DATE) AS report_month
    FROM sensor_measurements r
    JOIN installation_metadata m ON r.installation_id = m.installation_id AND m.is_active
), g AS (
    SELECT installation_id, report_month, square_meters, target_operation_temp,
           max(energy_consumption_kwh) - min(energy_consumption_kwh) AS total_energy_kwh,
           avg(power_consumption_kw) AS avg_power_kw,
           max(power_consumption_kw) AS peak_power_kw,
           min(power_consumption_kw) AS min_power_kw,
           CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) / 60.0 AS compressor_runtime_hours,
           count(*) FILTER (WHERE defrost_cycle_active) AS n_defrost,
           avg(temp_cabinet) AS avg_temp_cabinet,
           CAST(count(*) FILTER (WHERE abs(temp_cabinet - target_operation_temp) > 2) AS DOUBLE) / 60.0
               AS temp_deviation_hours,
           CAST(count(*) FILTER (WHERE data_quality = 'good') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE)
               AS data_completeness_pct,
           count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS alarm_count
    FROM j
    GROUP BY installation_id, report_month, square_meters, target_operation_temp
), k AS (
    SELECT *, total_energy_kwh / nullif(square_meters, 0) AS energy_per_sqm,
           CASE WHEN avg_power_kw > 0 THEN (20.0 - avg_temp_cabinet) / avg_power_kw END AS cop_estimated
    FROM g
)
SELECT installation_id, report_month, total_energy_kwh, energy_per_sqm, avg_power_kw, peak_power_kw,
       min_power_kw, compressor_runtime_hours,
       CAST(round(compressor_runtime_hours / 2.0) AS BIGINT) AS compressor_cycles,
       CAST(round(CAST(n_defrost AS DOUBLE) / 20.0) AS BIGINT) AS defrost_cycles_count,
       avg_temp_cabinet, temp_deviation_hours, data_completeness_pct, alarm_count, cop_estimated,
       energy_per_sqm / nullif(avg(energy_per_sqm) OVER (PARTITION BY report_month), 0)
           AS energy_efficiency_ratio
FROM k
