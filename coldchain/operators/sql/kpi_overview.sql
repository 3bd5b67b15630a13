-- Rounded listing of the stored KPIs.
SELECT installation_id, report_month, round(energy_per_sqm, 2) AS kWh_per_sqm,
       round(total_energy_kwh, 2) AS total_kwh, round(compressor_runtime_hours, 1) AS runtime_hours, alarm_count
FROM kpi_energy_monthly ORDER BY report_month, installation_id
