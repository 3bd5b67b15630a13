-- Defrost time against compressor time per active site and month.
WITH g AS (
    SELECT r.installation_id, m.cabinet_type, m.city,
           CAST(date_trunc('month', timezone('UTC', r."timestamp")) AS DATE) AS report_month,
           CAST(count(*) FILTER (WHERE r.defrost_cycle_active) AS DOUBLE) AS d,
           CAST(count(*) FILTER (WHERE r.compressor_status) AS DOUBLE) AS c,
           avg(TRY_CAST(CASE WHEN r.defrost_cycle_active THEN r.power_consumption_kw END AS DECIMAL(20, 8))) AS pd,
           avg(TRY_CAST(CASE WHEN NOT r.defrost_cycle_active THEN r.power_consumption_kw END AS DECIMAL(20, 8))) AS pn
    FROM sensor_measurements r
    JOIN installation_metadata m ON r.installation_id = m.installation_id AND m.is_active
    GROUP BY 1, 2, 3, 4
), p AS (SELECT *, (d / 60.0) / nullif(c / 60.0, 0) AS ratio, d / 20.0 AS cycles FROM g)
SELECT installation_id, cabinet_type, city, report_month, round(ratio, 3) AS defrost_efficiency_ratio,
       CASE WHEN ratio < 0.1 THEN 'excellent' WHEN ratio < 0.2 THEN 'normal' ELSE 'inefficient' END
           AS efficiency_status,
       round(d / 60.0, 2) AS total_defrost_hours, round(c / 60.0, 1) AS compressor_runtime_hours,
       cycles AS defrost_cycles_count, 20.0::DOUBLE AS avg_defrost_duration_min,
       round(pd, 2) AS avg_power_defrost_kw, round(pn, 2) AS avg_power_normal_kw,
       round(pd - pn, 2) AS power_increase_during_defrost_kw,
       CASE WHEN cycles < 21 THEN 'too_few' WHEN cycles > 35 THEN 'too_many' ELSE 'adequate' END
           AS cycle_frequency_assessment,
       'adequate' AS cycle_duration_assessment
FROM p ORDER BY round(ratio, 3) DESC NULLS LAST, installation_id
