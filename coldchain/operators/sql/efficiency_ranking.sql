-- Rank of every stored site-month by intensity over all months.
WITH j AS (
    SELECT k.*, m.cabinet_type, m.city FROM kpi_energy_monthly k
    JOIN installation_metadata m ON k.installation_id = m.installation_id
), w AS (
    SELECT *, rank() OVER (ORDER BY energy_per_sqm ASC NULLS FIRST) AS rk,
           energy_per_sqm / nullif(min(energy_per_sqm) OVER (), 0) AS rb FROM j
)
SELECT installation_id, cabinet_type, city, round(energy_per_sqm, 2) AS kWh_per_sqm_month,
       CAST(rk AS BIGINT) AS efficiency_rank, round(rb, 2) AS ratio_vs_best,
       round(compressor_runtime_hours, 1) AS runtime_hours, compressor_cycles,
       round(compressor_runtime_hours * 100 / 168.0, 1) AS uptime_percentage, alarm_count,
       round(temp_deviation_hours, 1) AS hours_out_of_range, round(data_completeness_pct, 1) AS data_quality_pct,
       CASE WHEN rb < 0.90 THEN 'excellent' WHEN rb < 1.10 THEN 'normal' ELSE 'inefficient' END
           AS performance_category,
       round(avg_power_kw, 2) AS avg_power_kw, round(cop_estimated, 2) AS cop_estimated
FROM w ORDER BY energy_per_sqm ASC NULLS FIRST
