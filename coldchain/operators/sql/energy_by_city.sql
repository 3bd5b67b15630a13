-- Total KPI energy per city and full location.
WITH v AS (
    SELECT k.installation_id, k.report_month AS month, k.total_energy_kwh, k.energy_per_sqm, k.cop_estimated,
           m.city, m.city || ', Argentina' AS location_full,
           round(k.total_energy_kwh * 0.15, 2) AS estimated_cost_usd
    FROM kpi_energy_monthly k LEFT JOIN installation_metadata m ON k.installation_id = m.installation_id
)
SELECT city, location_full, sum(total_energy_kwh) AS total_energy_kwh FROM v GROUP BY city, location_full
