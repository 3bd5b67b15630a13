-- The stored KPI table after repair: per site and month the row computed last (ties
-- settled by the remaining columns in table order, NULLs lowest).
SELECT kpi_id, installation_id, report_month, energy_per_sqm, total_energy_kwh, avg_power_kw, peak_power_kw, min_power_kw, compressor_runtime_hours, compressor_cycles, defrost_cycles_count, avg_temp_cabinet, temp_deviation_hours, cop_estimated, energy_efficiency_ratio, data_completeness_pct, alarm_count, calculated_at, calculation_source FROM (
    SELECT *, row_number() OVER (PARTITION BY installation_id, report_month ORDER BY calculated_at DESC NULLS LAST, kpi_id DESC NULLS LAST, energy_per_sqm DESC NULLS LAST, total_energy_kwh DESC NULLS LAST, avg_power_kw DESC NULLS LAST, peak_power_kw DESC NULLS LAST, min_power_kw DESC NULLS LAST, compressor_runtime_hours DESC NULLS LAST, compressor_cycles DESC NULLS LAST, defrost_cycles_count DESC NULLS LAST, avg_temp_cabinet DESC NULLS LAST, temp_deviation_hours DESC NULLS LAST, cop_estimated DESC NULLS LAST, energy_efficiency_ratio DESC NULLS LAST, data_completeness_pct DESC NULLS LAST, alarm_count DESC NULLS LAST, calculation_source DESC NULLS LAST) AS rn
    FROM kpi_energy_monthly
) WHERE rn = 1
