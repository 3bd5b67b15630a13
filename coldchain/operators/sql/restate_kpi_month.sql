-- Stored KPIs with the 2024-10 efficiency ratio recomputed from that month's intensities.
SELECT kpi_id, installation_id, report_month, energy_per_sqm, total_energy_kwh, avg_power_kw, peak_power_kw,
       min_power_kw, compressor_runtime_hours, compressor_cycles, defrost_cycles_count, avg_temp_cabinet,
       temp_deviation_hours, cop_estimated,
       CASE WHEN report_month = DATE '2024-10-01'
            THEN energy_per_sqm / nullif(avg(energy_per_sqm) OVER (PARTITION BY report_month), 0)
            ELSE energy_efficiency_ratio END AS energy_efficiency_ratio,
       data_completeness_pct, alarm_count, calculated_at, calculation_source
FROM kpi_energy_monthly
