-- Dashboard cards over the KPI rows with registry details.
WITH v AS (
    SELECT k.installation_id, k.report_month AS month, k.total_energy_kwh, k.energy_per_sqm, k.cop_estimated,
           m.city, m.city || ', Argentina' AS location_full,
           round(k.total_energy_kwh * 0.15, 2) AS estimated_cost_usd
    FROM kpi_energy_monthly k LEFT JOIN installation_metadata m ON k.installation_id = m.installation_id
)
SELECT sum(total_energy_kwh) AS total_energy_kwh, avg(energy_per_sqm) AS avg_energy_intensity,
       sum(estimated_cost_usd) AS total_cost_usd, avg(cop_estimated) AS avg_cop, 3.5::DOUBLE AS cop_target
FROM v
