-- Daily defrost count and effects per registered site.
WITH g AS (
    SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
           CAST(count(*) FILTER (WHERE defrost_cycle_active) AS DOUBLE) / 20.0 AS defrost_count,
           avg(TRY_CAST(CASE WHEN defrost_cycle_active THEN power_consumption_kw END AS DECIMAL(20, 8))) AS pd,
           avg(TRY_CAST(CASE WHEN NOT defrost_cycle_active THEN power_consumption_kw END AS DECIMAL(20, 8))) AS pn,
           avg(TRY_CAST(CASE WHEN defrost_cycle_active THEN temp_cabinet END AS DECIMAL(20, 8))) AS td
    FROM sensor_measurements GROUP BY 1, 2
)
SELECT g.installation_id, m.cabinet_type, g.date, g.defrost_count, round(g.pd, 2) AS power_during_defrost_kw,
       round(g.pn, 2) AS power_normal_kw, round(g.pd - g.pn, 2) AS power_increase_kw,
       round(g.td, 2) AS temp_during_defrost,
       CASE WHEN g.defrost_count < 3 THEN 'too_few' WHEN g.defrost_count > 5 THEN 'too_many' ELSE 'normal' END
           AS defrost_evaluation
FROM g JOIN installation_metadata m ON g.installation_id = m.installation_id
ORDER BY g.installation_id, g.date
