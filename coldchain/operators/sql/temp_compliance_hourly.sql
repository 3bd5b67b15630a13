-- Temperature compliance per registered site and hour of day.
WITH g AS (
    SELECT r.installation_id, CAST(hour(timezone('UTC', r."timestamp")) AS INTEGER) AS hour_of_day,
           m.target_operation_temp AS target, avg(TRY_CAST(r.temp_cabinet AS DECIMAL(20, 8))) AS t, count(*) AS n,
           count(*) FILTER (WHERE abs(r.temp_cabinet - m.target_operation_temp) > 2) AS n_out
    FROM sensor_measurements r JOIN installation_metadata m ON r.installation_id = m.installation_id
    GROUP BY 1, 2, 3
), p AS (SELECT *, CAST(n_out AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) AS pct FROM g)
SELECT installation_id, hour_of_day, round(t, 2) AS avg_temp_cabinet, round(target, 2) AS target_temp,
       round(t - target, 2) AS deviation, round(pct, 2) AS out_of_range_pct,
       CASE WHEN pct > 15 THEN 'critical' WHEN pct > 8 THEN 'attention' ELSE 'normal' END AS hour_status
FROM p ORDER BY installation_id, hour_of_day
