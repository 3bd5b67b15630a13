-- Efficiency ratio bands of the stored KPIs.
SELECT installation_id, round(energy_per_sqm, 2) AS kWh_per_sqm,
       round(energy_efficiency_ratio, 3) AS efficiency_ratio,
       CASE WHEN energy_efficiency_ratio < 0.95 THEN 'excellent'
            WHEN energy_efficiency_ratio < 1.05 THEN 'normal' ELSE 'inefficient' END AS performance
FROM kpi_energy_monthly ORDER BY energy_per_sqm ASC NULLS FIRST
