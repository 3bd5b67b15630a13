-- Stored KPIs with registry details, intensity band and cost at 0.15 USD/kWh.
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
