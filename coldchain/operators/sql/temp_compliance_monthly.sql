-- Share of time outside target +/- 2 degrees per active site and month.
WITH g AS (
    SELECT r.installation_id, m.cabinet_type, m.city, m.target_operation_temp,
           CAST(date_trunc('month', timezone('UTC', r."timestamp")) AS DATE) AS report_month,
           count(*) AS n,
           count(*) FILTER (WHERE abs(r.temp_cabinet - m.target_operation_temp) > 2) AS n_out,
           avg(TRY_CAST(r.temp_cabinet AS DECIMAL(20, 8))) AS t,
           avg(TRY_CAST(abs(r.temp_cabinet - m.target_operation_temp) AS DECIMAL(20, 8))) AS dev,
           stddev_samp(r.temp_cabinet) AS sd
    FROM sensor_measurements r
    JOIN installation_metadata m ON r.installation_id = m.installation_id AND m.is_active
    GROUP BY 1, 2, 3, 4, 5
), p AS (
    SELECT *, CAST(n_out AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) AS pct, CAST(n_out AS DOUBLE) / 60.0 AS hrs FROM g
)
SELECT installation_id, cabinet_type, city, report_month, round(pct, 2) AS temp_out_of_range_pct,
       CASE WHEN pct < 5 THEN 'excellent' WHEN pct < 10 THEN 'acceptable' ELSE 'problem' END AS compliance_status,
       round(hrs, 1) AS hours_out_of_range, round(t, 2) AS avg_temp_actual, target_operation_temp,
       round(dev, 2) AS avg_deviation_celsius, round(sd, 2) AS temp_variability,
       CASE WHEN pct > 10 THEN 'product_loss_risk (' || CAST(CAST(round(hrs) AS BIGINT) AS VARCHAR) || ' h)'
            WHEN pct > 5 THEN 'monitor' ELSE 'adequate' END AS impact_assessment
FROM p ORDER BY pct DESC, installation_id
