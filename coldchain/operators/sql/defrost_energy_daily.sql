-- Share of each site's daily energy spent in defrost.
WITH g AS (
    SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
           max(energy_consumption_kwh) - min(energy_consumption_kwh) AS total,
           CAST(count(*) FILTER (WHERE defrost_cycle_active) AS DOUBLE) / 60.0 AS hrs,
           avg(TRY_CAST(CASE WHEN defrost_cycle_active THEN power_consumption_kw END AS DECIMAL(20, 8))) AS pd
    FROM sensor_measurements GROUP BY 1, 2
), p AS (SELECT *, pd * hrs AS e, (pd * hrs) / nullif(total, 0) * 100 AS pct FROM g)
SELECT installation_id, date, round(total, 2) AS total_energy_kwh, round(e, 2) AS defrost_energy_kwh,
       round(pct, 2) AS defrost_energy_pct, round(hrs, 2) AS defrost_hours,
       CASE WHEN pct > 15 THEN 'high' WHEN pct > 10 THEN 'moderate' ELSE 'low' END AS energy_impact_assessment
FROM p ORDER BY installation_id, date
