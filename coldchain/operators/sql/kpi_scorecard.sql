-- Target checks per active site and month.
WITH j AS (
    SELECT r.*, m.square_meters, m.target_operation_temp, m.cabinet_type,
           CAST(date_trunc('month', timezone('UTC', r."timestamp")) AS DATE) AS report_month
    FROM sensor_measurements r
    JOIN installation_metadata m ON r.installation_id = m.installation_id AND m.is_active
), g AS (
    SELECT installation_id, report_month, cabinet_type,
           (max(energy_consumption_kwh) - min(energy_consumption_kwh)) / nullif(square_meters, 0) AS energy_per_sqm,
           avg(power_consumption_kw) AS p, avg(temp_cabinet) AS t,
           CAST(count(*) - count(*) FILTER (WHERE abs(temp_cabinet - target_operation_temp) > 2) AS DOUBLE) * 100.0
               / CAST(count(*) AS DOUBLE) AS in_range_pct,
           CAST(count(*) FILTER (WHERE defrost_cycle_active) AS DOUBLE)
               / nullif(CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE), 0) AS defrost_ratio,
           CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) * 100.0
               / nullif(CAST(count(compressor_status) AS DOUBLE), 0) AS uptime_pct
    FROM j
    GROUP BY installation_id, report_month, square_meters, target_operation_temp, cabinet_type
), c AS (
    SELECT *, CASE WHEN p > 0 THEN (20.0 - t) / p END AS cop_estimated FROM g
)
SELECT installation_id, report_month, cabinet_type, energy_per_sqm, cop_estimated, in_range_pct,
       defrost_ratio, uptime_pct,
       CASE WHEN cabinet_type = 'fruit' THEN energy_per_sqm < 30
            WHEN cabinet_type = 'frozen' THEN energy_per_sqm < 40 END AS intensity_ok,
       in_range_pct > 95 AS temp_ok,
       defrost_ratio < 0.1 AS defrost_ok,
       uptime_pct BETWEEN 90 AND 95 AS uptime_ok,
       cop_estimated > 2.5 AS cop_ok,
       CASE WHEN cop_estimated >= 3.5 THEN 'efficient' WHEN cop_estimated >= 2.5 THEN 'acceptable'
            ELSE 'inefficient' END AS cop_band
FROM c
