-- Incremental refresh as of 2025-02-24: staged rows dated from 2025-02-17 and ingested
-- after the latest watermark (with every required value) are selected; ids not stored yet
-- are added once (latest ingested); the UTC months of the selected rows are recomputed with
-- the monthly KPI formulas over the readings including the added rows.
WITH w AS (SELECT max(last_processed) AS wm FROM etl_watermark),
sel AS (
    SELECT s.* FROM sensor_measurements_staging s, w
    WHERE CAST(timezone('UTC', s."timestamp") AS DATE) >= DATE '2025-02-17'
      AND (w.wm IS NULL OR s.ingestion_timestamp > w.wm)
      AND s.measurement_id IS NOT NULL AND s.installation_id IS NOT NULL AND s."timestamp" IS NOT NULL
), one AS (
    SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY ingestion_timestamp DESC NULLS LAST, installation_id DESC NULLS LAST, "timestamp" DESC NULLS LAST, temp_evaporator DESC NULLS LAST, temp_suction DESC NULLS LAST, temp_discharge DESC NULLS LAST, temp_ambient DESC NULLS LAST, temp_cabinet DESC NULLS LAST, pressure_suction DESC NULLS LAST, pressure_discharge DESC NULLS LAST, power_consumption_kw DESC NULLS LAST, energy_consumption_kwh DESC NULLS LAST, current_phase_a DESC NULLS LAST, current_phase_b DESC NULLS LAST, current_phase_c DESC NULLS LAST, voltage DESC NULLS LAST, power_factor DESC NULLS LAST, compressor_status DESC NULLS LAST, defrost_cycle_active DESC NULLS LAST, door_open DESC NULLS LAST, alarm_high_temp DESC NULLS LAST, alarm_low_pressure DESC NULLS LAST, alarm_high_pressure DESC NULLS LAST, data_quality DESC NULLS LAST, gateway_connection_status DESC NULLS LAST, source_system DESC NULLS LAST, firmware_version DESC NULLS LAST, compressor_speed_pct DESC NULLS LAST) AS rn FROM sel
), added AS (
    SELECT measurement_id, installation_id, "timestamp", temp_evaporator, temp_suction, temp_discharge, temp_ambient, temp_cabinet, pressure_suction, pressure_discharge, power_consumption_kw, energy_consumption_kwh, current_phase_a, current_phase_b, current_phase_c, voltage, power_factor, compressor_status, defrost_cycle_active, door_open, alarm_high_temp, alarm_low_pressure, alarm_high_pressure, data_quality, gateway_connection_status, ingestion_timestamp, source_system FROM one
    WHERE rn = 1 AND measurement_id NOT IN (SELECT measurement_id FROM sensor_measurements)
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS report_month FROM sel
), sensor_measurements AS (
    SELECT * FROM (SELECT measurement_id, installation_id, "timestamp", temp_evaporator, temp_suction, temp_discharge, temp_ambient, temp_cabinet, pressure_suction, pressure_discharge, power_consumption_kw, energy_consumption_kwh, current_phase_a, current_phase_b, current_phase_c, voltage, power_factor, compressor_status, defrost_cycle_active, door_open, alarm_high_temp, alarm_low_pressure, alarm_high_pressure, data_quality, gateway_connection_status, ingestion_timestamp, source_system FROM sensor_measurements UNION ALL SELECT * FROM added) a
    WHERE CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) IN (SELECT report_month FROM months)
), j AS (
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
