-- Stored KPIs with the site's details, an intensity band and the cost at 0.15 USD per kWh.
SELECT installation_id, report_month AS month, total_energy_kwh, energy_per_sqm, avg_power_kw, peak_power_kw,
       compressor_runtime_hours, compressor_cycles, defrost_cycles_count, alarm_count, temp_deviation_hours,
       cop_estimated, energy_efficiency_ratio, site.city, 'Argentina' AS country,
       site.city || ', Argentina' AS location_full, site.cabinet_type, site.square_meters AS floor_area_sqm,
       site.target_operation_temp, site.controller_model AS refrigerant_type,
       site.controller_model AS compressor_model, site.installation_date,
       round(energy_per_sqm * 100D) / 100D AS energy_intensity,
       CASE WHEN energy_per_sqm < 30 THEN 'excellent' WHEN energy_per_sqm < 40 THEN 'good'
            WHEN energy_per_sqm < 50 THEN 'fair' ELSE 'improvable' END AS efficiency_category,
       round(total_energy_kwh * 0.15D * 100D) / 100D AS estimated_cost_usd
FROM {kpis} LEFT JOIN {registry} AS site USING (installation_id)
