-- Four fleet compliance figures over all history of the active sites.
WITH s AS (
    SELECT r.installation_id, count(*) AS n,
           count(*) FILTER (WHERE abs(r.temp_cabinet - m.target_operation_temp) > 2) AS n_out
    FROM sensor_measurements r
    JOIN installation_metadata m ON r.installation_id = m.installation_id AND m.is_active
    GROUP BY r.installation_id
), p AS (
    SELECT CAST(n_out AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) AS share, n_out FROM s
), a AS (
    -- mean hours = sum(n_out) / (60 * sites), rounded half up to tenths in integer arithmetic
    SELECT count(*) AS sites, count(*) FILTER (WHERE share < 5) AS ok, count(*) FILTER (WHERE share > 10) AS bad,
           (20 * sum(n_out) + 60 * count(*)) // nullif(120 * count(*), 0) AS q FROM p
)
SELECT 'sites_analyzed' AS metric, CAST(sites AS VARCHAR) AS value FROM a
UNION ALL SELECT 'sites_compliant', CAST(ok AS VARCHAR) FROM a
UNION ALL SELECT 'sites_needing_attention', CAST(bad AS VARCHAR) FROM a
UNION ALL SELECT 'avg_hours_out_of_range',
    CASE WHEN q IS NULL THEN NULL WHEN q % 10 = 0 THEN CAST(q // 10 AS VARCHAR)
         ELSE CAST(q // 10 AS VARCHAR) || '.' || CAST(q % 10 AS VARCHAR) END
FROM a
