-- Gap to the best intensity of the same cabinet type, with a recommendation.
WITH j AS (
    SELECT k.*, m.cabinet_type, m.square_meters FROM kpi_energy_monthly k
    JOIN installation_metadata m ON k.installation_id = m.installation_id
), b AS (
    SELECT cabinet_type, min(energy_per_sqm) AS best FROM j GROUP BY cabinet_type
)
SELECT j.installation_id, j.cabinet_type, round(j.energy_per_sqm, 2) AS current_kWh_per_sqm,
       round(b.best, 2) AS best_practice_kWh_per_sqm, round(j.energy_per_sqm - b.best, 2) AS improvement_potential,
       round((j.energy_per_sqm - b.best) * j.square_meters, 2) AS monthly_savings_kwh,
       CASE WHEN j.alarm_count > 5 THEN 'many_alarms'
            WHEN j.temp_deviation_hours > 10 THEN 'adjust_setpoint'
            WHEN j.compressor_cycles > 100 THEN 'too_many_cycles'
            WHEN j.cop_estimated < 2 THEN 'low_cop' ELSE 'normal' END AS recommendation
FROM j JOIN b ON j.cabinet_type = b.cabinet_type
WHERE j.energy_per_sqm > b.best
ORDER BY improvement_potential DESC
